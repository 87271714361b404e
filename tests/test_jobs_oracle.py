"""Validation, booking-side, change and load jobs against DuckDB SQL that
states their results, on the small tables and on the odd copy."""

import pytest

from seatflow.operators import  validation
from seatflow.plans import jobs
from seatflow.sources import documents
from tests.conftest import assert_matches_sql

ORACLES = [
    ("validate_booking_requests", jobs.validate_booking_requests, validation.VALIDATE_BOOKING_REQUESTS_SQL),
    ("validate_event_forms", jobs.validate_event_forms, validation.VALIDATE_EVENT_FORMS_SQL),
    ("validate_event_payloads", jobs.validate_event_payloads, validation.VALIDATE_EVENT_PAYLOADS_SQL),
    ("validate_seat_edits", jobs.validate_seat_edits, validation.VALIDATE_SEAT_EDITS_SQL),
    ("export_documents", jobs.export_documents, documents.EXPORT_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_oracle(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), sql, path)
