import pytest

from panelcast.session import PARALLELISM_SETTING, map_concurrently, temporary_settings


def test_map_concurrently_preserves_order_and_job_group(spark):
    def run_job(num_rows: int) -> tuple:
        return spark.range(num_rows).count(), spark.sparkContext.getLocalProperty(
            "spark.jobGroup.id"
        )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert map_concurrently(spark, run_job, [30, 10, 20]) == [
            (30, "nightly"),
            (10, "nightly"),
            (20, "nightly"),
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_exception_propagates_and_settings_are_restored(spark):
    with pytest.raises(ZeroDivisionError), temporary_settings(
        spark, {PARALLELISM_SETTING: "1"}
    ):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])
    assert spark.conf.get(PARALLELISM_SETTING, None) is None
