"""Test that results are unchanged when Spark recomputes stages, as it does after executor loss."""

import pytest

from tablekeep.plans.rental.catalog_loads import assign_surrogate_keys
from tablekeep.plans.rental.customers import customer_ledger, customer_rental_gaps
from tests.helpers import settings

MANY_SHUFFLES_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def simulate_shuffle_loss(spark) -> None:
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "job", [assign_surrogate_keys, customer_ledger, customer_rental_gaps]
)
def test_results_using_sampled_partition_boundaries_are_stable_on_recomputation(
    spark, sample, job
):
    with settings(spark, MANY_SHUFFLES_CONF):
        result = job(spark, sample)
        expected = sorted(result.collect())
        simulate_shuffle_loss(spark)
        assert sorted(result.collect()) == expected
