"""Replay quarantined messages into a bar table."""

import logging

from pyspark.sql import DataFrame

from candlemill.operators.messages import accepted, is_well_formed
from candlemill.operators.repairs import repair_messages
from candlemill.schemas import DELIVERY_KEY, MESSAGE_KEY
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import Table

log = logging.getLogger(__name__)


def replay_repaired(quarantine: Table, watchlist: DataFrame, bar_table: Table) -> int:
    """Move repairable messages from quarantine to the bar table and return the number moved.

    Each bar is written before its message is deleted, and only if it is not already in the table,
    so rerunning after a failure neither loses nor duplicates data. Other messages are preserved
    byte for byte, and quarantine partitions with no repairable messages are not rewritten.
    """
    quarantine.create().finish_rewrite()
    key_columns = list(MESSAGE_KEY)
    repaired = repair_messages(quarantine.read(), watchlist).filter(is_well_formed())
    repaired = materialize(repaired.dropDuplicates(key_columns))

    def drop_repaired(messages: DataFrame) -> DataFrame:
        return quarantine.layout.regrouped(
            messages.join(repaired.select(key_columns), key_columns, "left_anti")
        )

    if days := quarantine.layout.days_of(repaired):
        bar_table.create().append(bar_table.unstored(accepted(repaired), DELIVERY_KEY))
        quarantine.rewrite(drop_repaired, days)
    replayed_count = repaired.count()
    log.info(
        "Replayed %d messages from %s into %s",
        replayed_count,
        quarantine.name,
        bar_table.name,
    )
    return replayed_count
