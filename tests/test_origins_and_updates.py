"""The index of records behind published figures, and stored publications brought up to date."""

import pytest
from pyspark.sql import functions as F

from aurum.plans import origins, updates
from aurum.sources.tables import Inputs
from tests.conftest import assert_matches_sql, data_folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(origins.figure_origins, origins.FIGURE_ORIGINS_SQL), (updates.publication_update, updates.PUBLICATION_UPDATE_SQL)],
    ids=["figure_origins", "publication_update"],
)
def test_matches_sql(spark, job, sql, folder):
    assert assert_matches_sql(job(spark, data_folder(folder)), sql, data_folder(folder))


def test_changed_records_change_exactly_the_figures_named(spark, scratch_dir):
    """One record of each kind gets another amount, made up for the test."""
    inputs = Inputs(spark, data_folder("sf0.001"))
    index = origins.OriginIndex(spark, scratch_dir)
    index.write(origins.origin_index(inputs))
    by_record = spark.read.parquet(index.by_record)
    chosen = {}
    for name, of_kind in {
        "indicator": "source = 'indicator_values' AND role = 'previous_value'",
        "rate": "role = 'rate'",
        "line": "source = 'wage_rows' AND role = 'value'",
    }.items():
        chosen[name] = by_record.where(of_kind).orderBy("source_id", "item").select("source", "source_id", "item").first()
    records = [tuple(chosen[name])[1:] for name in ("indicator", "rate")]
    is_chosen = F.struct("load_id", "pos").isin([F.struct(F.lit(load).cast("bigint"), F.lit(pos)) for load, pos in records])
    line = (F.col("file_id") == chosen["line"].source_id) & (F.col("line_no") == chosen["line"].item)
    changed = Inputs(
        spark, inputs,
        indicator_values=inputs.indicator_values().withColumn("value", F.when(is_chosen, F.col("value") * 3).otherwise(F.col("value"))),
        wage_rows=inputs.wage_rows().withColumn("OBS_VALUE", F.when(line, "123.25").otherwise(F.col("OBS_VALUE"))),
    )
    rows = updates.row_changes(updates.publication_rows(inputs, 2024), updates.publication_rows(changed, 2024))
    touched = {tuple(r) for r in rows.select("metric", "country_iso3_code").distinct().collect()}
    named = {tuple(r) for r in index.figures_of(spark.createDataFrame(list(chosen.values()))).collect()}
    assert touched == named and len(named) >= 2
    for table_name, code in named:
        behind = {tuple(r) for r in index.records_of(table_name, code).select("source", "source_id", "item").collect()}
        assert behind & {tuple(r) for r in chosen.values()}


def test_a_publication_survives_a_stop_and_counts_repeated_rows(spark, scratch_dir):
    schema = "code string, amount double"
    old = spark.createDataFrame([("XAB", 1.0), ("XAB", 1.0), ("XCD", None)], schema)
    new = spark.createDataFrame([("XAB", 1.0), ("XCD", None), ("XEF", 2.0), ("XEF", 2.0)], schema)
    publication = updates.Publication(spark, scratch_dir)
    assert publication.update(old).count() == 3
    # A run that stopped after its list of changes, before its rows.
    updates.row_changes(old, new).write.parquet(publication._path(1, "changes"))
    assert sorted(tuple(r) for r in publication.rows().dropna().collect()) == [("XAB", 1.0), ("XAB", 1.0)]
    expected = [("added", "XEF", 2.0), ("added", "XEF", 2.0), ("removed", "XAB", 1.0)]
    assert sorted(tuple(r) for r in publication.update(new).collect()) == expected
    assert publication.rows().exceptAll(new).isEmpty() and publication.rows().count() == 4
    assert publication.update(new).isEmpty() and publication.current() == 2


def test_an_empty_publication_can_be_stored_and_filled(spark, scratch_dir):
    rows = spark.createDataFrame([("XAB", 1.0)], "code string, amount double")
    publication = updates.Publication(spark, scratch_dir)
    assert publication.update(rows.limit(0)).isEmpty() and publication.rows().isEmpty()
    assert [tuple(r) for r in publication.update(rows).collect()] == [("added", "XAB", 1.0)]
