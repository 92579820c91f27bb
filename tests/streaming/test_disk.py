from tallymart.plans.staging.entities import ORDERS
from tallymart.runtime import SHUFFLE_CLEANUP_KEY
from tallymart.sources.landing import Landing
from tallymart.streaming.runner import ChangeJob
from tests.support.rows import insert, make_order, write_landing


def test_shuffle_cleanup_is_enabled_only_within_batch_steps(spark, inbox, target):
    def record_cleanup_setting(warehouse, changes) -> None:
        cleanup_settings.append(
            changes[ORDERS].sparkSession.conf.get(SHUFFLE_CLEANUP_KEY)
        )

    cleanup_settings = []
    source = write_landing(inbox, order_changes=[insert(1, make_order("O1"))])
    ChangeJob(
        "orders", Landing(spark, source), target, [ORDERS], [record_cleanup_setting]
    ).run_pending()
    assert (cleanup_settings, spark.conf.get(SHUFFLE_CLEANUP_KEY)) == (
        ["true"],
        "false",
    )
