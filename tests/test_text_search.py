"""Searches through the inverted index: any number of them, any pattern, and the
same result when nothing may be broadcast."""

import random

from pyspark.sql import functions as F

from seatflow.operators import catalog, reports, text_search
from seatflow.plans import jobs
from tests.conftest import assert_matches_sql, duckdb_rows


def test_search_without_broadcast(spark, small_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_matches_sql(jobs.catalog_search(spark, small_dir), catalog.CATALOG_SEARCH_SQL, small_dir)
        assert_matches_sql(jobs.ledger_search_terms(spark, small_dir), reports.LEDGER_SEARCH_TERMS_SQL, small_dir)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_candidates_hold_every_match_and_few_others(spark):
    """Made-up texts and searches of few letters, so that many match."""
    pick = random.Random(4)
    texts = ["".join(pick.choice("abż ") for _ in range(pick.randrange(9))) for _ in range(300)]
    terms = sorted({"".join(pick.choice("abż ") for _ in range(pick.randrange(6))) for _ in range(150)} | {"zzz", ""})
    left = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("pieces", text_search.text_pieces(F.col("text")))
    right = spark.createDataFrame([(t,) for t in terms], "term string").withColumn("pieces", text_search.term_pieces(F.array("term")))
    found = text_search.candidates(left, right)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    pairs = {(r.id, r.term) for r in found.collect()}
    matches = {(k, t) for k, text in enumerate(texts) for t in terms if t in text}
    assert matches <= pairs and len(pairs) < 2 * len(matches)


def test_many_ledger_searches(spark, small_dir):
    """More searches than could sensibly be sent to every task."""
    t = jobs.load_tables(spark, small_dir)
    names = [r[0] for r in duckdb_rows("SELECT DISTINCT last_name FROM reservations ORDER BY 1 LIMIT 20", small_dir)[1]]
    searches = spark.range(12_000).select(F.col("id").alias("search_id"), F.when(F.col("id") < len(names), F.element_at(
        F.array(*[F.lit(n) for n in names]), (F.col("id") % len(names) + 1).cast("int"))).otherwise(F.concat(F.lit("nobody "), "id")).alias("q"))
    got = reports.ledger_search_terms(t, searches).groupBy("search_id").count().collect()
    want = {k: reports.search_reservations(t, n).count() for k, n in enumerate(names[:3])}
    assert {r.search_id: r["count"] for r in got if r.search_id < 3} == want and max(r.search_id for r in got) < len(names)
