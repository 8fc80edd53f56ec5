"""Filter jobs and the trimmed-key join compared with their reference SQL."""

import pytest

from erario.plans import jobs, reference_sql

from conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql

NAMES = ["filter_allow_lists", "filter_required", "filter_custom", "filter_remap_result",
         "join_trimmed_key"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_filter_job_matches_sql(spark, name, folder, request):
    path = request.getfixturevalue("sf_dir" if folder == "sf0.01" else "odd_dir")
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(path), reference_sql(name)))


def test_python_predicate_equals_column_and_ignores_split(spark, sf_dir):
    from erario.operators.filters import custom_filter
    one = rows_of_spark(jobs.filter_custom(spark, sf_dir))
    raw = spark.read.parquet(f"{sf_dir}/certificado_fase.parquet")
    for parts in (1, 7):
        many = rows_of_spark(custom_filter(raw.repartition(parts), jobs.urgent_large_phase))
        assert_same_rows(one, many)
