"""Texts with line breaks, quotes and digits in CSV files and feeds; feeds and tables that lack usable rows."""

import math

from pyspark.sql import functions as F

from vellum.plans import feeds, screening

MEASURES = [f"f{i}" for i in range(1, 11)]
PAGES = "file_name string, " + ", ".join(f"{c} double" for c in MEASURES) + ", author string"


def test_salary_with_a_line_end_is_no_whole_number(spark):
    lines = spark.createDataFrame([("ann;5\r",), ("ann;5\n",), ("ann;5",), (" ",)], "line string")
    reasons = [r[0] for r in lines.select(feeds.quarantine_reason(F.col("line"))).collect()]
    assert reasons == ["bad_salary", "bad_salary", None, "empty"]
    assert [r.salary for r in feeds.parse_salary_lines(lines).collect()] == [None, None, 5]


def test_naive_bayes_weights_of_an_absent_outcome(spark, tmp_path):
    columns = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "pedigree", "age"]
    rows = [(k, *[k + c for c in range(5)], 20.5 + k, 0.5, 30 + k, 0) for k in range(1, 9)]
    schema = "screening_id bigint, " + ", ".join(f"{c} {'double' if c in ('bmi', 'pedigree') else 'int'}" for c in columns) + ", outcome int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "screenings.parquet"))
    found = screening.screening_naive_bayes_weights(spark, str(tmp_path)).collect()
    assert len(found) == 16
    assert {(r.outcome, round(r.log_prior, 12)) for r in found} == {(0, round(math.log(9 / 10), 12)), (1, round(math.log(1 / 10), 12))}
    assert all(math.isclose(r.log_weight, math.log(1 / 8)) for r in found if r.outcome == 1)
