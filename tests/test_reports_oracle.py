"""Each job against DuckDB SQL that states its expected result, on the small
tables and on the odd copy with nulls, repeated rows and repeated keys."""

import pytest

from seatflow.operators import catalog, integrity, reports, seating
from seatflow.plans import jobs
from tests.conftest import assert_matches_sql

ORACLES = [
    ("event_catalog", jobs.event_catalog, catalog.EVENT_CATALOG_SQL),
    ("catalog_search", jobs.catalog_search, catalog.CATALOG_SEARCH_SQL),
    ("event_occupancy", jobs.event_occupancy, catalog.EVENT_OCCUPANCY_SQL),
    ("classify_availability", jobs.classify_availability, catalog.CLASSIFY_AVAILABILITY_SQL),
    ("sold_out_candidates", jobs.sold_out_candidates, catalog.SOLD_OUT_CANDIDATES_SQL),
    ("listing_labels", jobs.listing_labels, catalog.LISTING_LABELS_SQL),
    ("classify_venues", jobs.classify_venues, catalog.CLASSIFY_VENUES_SQL),
    ("event_layout_mismatch", jobs.event_layout_mismatch, catalog.EVENT_LAYOUT_MISMATCH_SQL),
    ("generate_seat_grid", jobs.generate_seat_grid, seating.GENERATE_SEAT_GRID_SQL),
    ("generate_seats_from_rules", jobs.generate_seats_from_rules, seating.GENERATE_SEATS_FROM_RULES_SQL),
    ("seat_map_positions", jobs.seat_map_positions, seating.SEAT_MAP_POSITIONS_SQL),
    ("classify_seats", jobs.classify_seats, seating.CLASSIFY_SEATS_SQL),
    ("assign_stands", jobs.assign_stands, seating.ASSIGN_STANDS_SQL),
    ("stand_occupancy", jobs.stand_occupancy, seating.STAND_OCCUPANCY_SQL),
    ("occupancy_by_row", jobs.occupancy_by_row, seating.OCCUPANCY_BY_ROW_SQL),
    ("adjacent_free_blocks", jobs.adjacent_free_blocks, seating.ADJACENT_FREE_BLOCKS_SQL),
    ("duplicate_seat_positions", jobs.duplicate_seat_positions, seating.DUPLICATE_SEAT_POSITIONS_SQL),
    ("admin_seat_maps", jobs.admin_seat_maps, seating.ADMIN_SEAT_MAPS_SQL),
    ("event_seat_maps", jobs.event_seat_maps, seating.EVENT_SEAT_MAPS_SQL),
    ("event_pages", jobs.event_pages, seating.EVENT_PAGES_SQL),
    ("reservation_lines", jobs.reservation_lines, reports.RESERVATION_LINES_SQL),
    ("reservation_ledger", jobs.reservation_ledger, reports.RESERVATION_LEDGER_SQL),
    ("reservation_tickets", jobs.reservation_tickets, reports.RESERVATION_TICKETS_SQL),
    ("ticket_lookup", jobs.ticket_lookup, reports.TICKET_LOOKUP_SQL),
    ("search_reservations", jobs.search_reservations, reports.SEARCH_RESERVATIONS_SQL),
    ("ledger_search_terms", jobs.ledger_search_terms, reports.LEDGER_SEARCH_TERMS_SQL),
    ("cancelled_event_refunds", jobs.cancelled_event_refunds, reports.CANCELLED_EVENT_REFUNDS_SQL),
    ("recent_reservations", jobs.recent_reservations, reports.RECENT_RESERVATIONS_SQL),
    ("dashboard_figures", jobs.dashboard_figures, reports.DASHBOARD_FIGURES_SQL),
    ("basket_quotes", jobs.basket_quotes, reports.BASKET_QUOTES_SQL),
    ("ledger_labels", jobs.ledger_labels, reports.LEDGER_LABELS_SQL),
    ("ticket_labels", jobs.ticket_labels, reports.TICKET_LABELS_SQL),
    ("attendee_manifest", jobs.attendee_manifest, reports.ATTENDEE_MANIFEST_SQL),
    ("seat_link_history", jobs.seat_link_history, reports.SEAT_LINK_HISTORY_SQL),
    ("event_revenue", jobs.event_revenue, reports.EVENT_REVENUE_SQL),
    ("category_summary", jobs.category_summary, reports.CATEGORY_SUMMARY_SQL),
    ("customer_bookings", jobs.customer_bookings, reports.CUSTOMER_BOOKINGS_SQL),
    ("event_sales_timeline", jobs.event_sales_timeline, reports.EVENT_SALES_TIMELINE_SQL),
    ("double_booked_seats", jobs.double_booked_seats, integrity.DOUBLE_BOOKED_SEATS_SQL),
    ("seat_reservation_mismatches", jobs.seat_reservation_mismatches, integrity.SEAT_RESERVATION_MISMATCHES_SQL),
    ("reservations_without_seats", jobs.reservations_without_seats, integrity.RESERVATIONS_WITHOUT_SEATS_SQL),
    ("check_constraints", jobs.check_constraints, integrity.CHECK_CONSTRAINTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_oracle(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), sql, path)
