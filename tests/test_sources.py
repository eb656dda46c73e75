import os

import pytest
from pyspark.sql import functions as F

from aurum.operators.wages import typed_lines
from aurum.plans import refresh
from aurum.sources.wage_csv import MissingColumnError, read_wage_csv, unreadable_value_count
from tests.conftest import data_folder

HEADER = "REF_AREA,MEASURE,UNIT_MEASURE,SEX,PAY_PERIOD,PRICE_BASE,TIME_PERIOD,OBS_VALUE,OBS_STATUS"
REORDERED = "OBS_VALUE,REF_AREA,MEASURE,UNIT_MEASURE,SEX,PAY_PERIOD,PRICE_BASE,TIME_PERIOD,OBS_STATUS"


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_columns_bind_by_header_name(spark, scratch_dir):
    # Made-up wage lines, with the columns of the second file in another order.
    a = _write(scratch_dir, "a.csv", [HEADER, "XAB,EARN_MIN_CUR,QAB_PPP,_T,A,V,2024, 1.5e3 ,A"])
    b = _write(scratch_dir, "b.csv", [REORDERED, "NaN,XAC,EARN_MIN_CUR,QAC,_T,A,V,2024,A", " ,XAD,EARN_MIN_CUR,QAD,F,A,V,2024,A"])
    raw = read_wage_csv(spark, [a, b]).withColumn("file_id", F.lit(1)).withColumn("line_no", F.lit(1))
    typed = typed_lines(raw)
    got = {r["ref_area"]: (r["value"], r["currency"]) for r in typed.collect()}
    assert got == {"XAB": (1500.0, "QAB"), "XAC": (None, "QAC"), "XAD": (None, "QAD")}
    assert unreadable_value_count(typed).first()["unreadable_values"] == 1


def test_missing_required_column_fails(spark, scratch_dir):
    bad = _write(scratch_dir, "c.csv", ["REF_AREA,MEASURE", "XAB,EARN_MIN_CUR"])
    with pytest.raises(MissingColumnError):
        read_wage_csv(spark, [bad])


def test_silver_tables_are_tagged_and_overwritten(spark):
    base = data_folder("sf0.001")
    counts = refresh.write_silver_tables(spark, base)
    rules = {r["rule"] for r in counts.collect()}
    assert "gdp_ppp_previous_not_null" in rules and "current_account_balance_latest_not_null" in rules
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES gdp_ppp_silver").collect()}
    assert props.get("quality") == "silver"
    n = spark.table("gdp_ppp_silver").count()
    refresh.write_silver_tables(spark, base)
    assert spark.table("gdp_ppp_silver").count() == n
