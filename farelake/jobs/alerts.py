"""The alert job. It writes messages to an outbox table; downstream consumers handle delivery."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farelake.functions.times import to_naive_utc, timestamp_literal
from farelake.operators.alerts import (
    ALERT_KEY,
    CHANNEL_TEMPLATES,
    alert_messages,
    summarize_alerts,
    fare_alerts,
)
from farelake.operators.fares import cheapest_by_route
from farelake.sources.scratch import materialize
from farelake.sources.store import FareStore
from farelake.sources.tables import AppendOnlyTable


@dataclass(frozen=True)
class AlertReport:
    """The result of one alert check: the alerts, their outbox messages, and a one-row summary."""

    alerts: DataFrame
    messages: DataFrame
    summary: DataFrame


def check_alerts(
    store: FareStore,
    thresholds: DataFrame,
    now: datetime,
    channels: Mapping[str, str] = CHANNEL_TEMPLATES,
) -> AlertReport:
    """Compare the store's cheapest fares with the thresholds and write one message per alert and channel.

    ``channels`` maps each channel name to its message template.
    """
    cheapest_fares = materialize(cheapest_by_route(store.history()))
    return publish_alerts(cheapest_fares, thresholds, store.outbox, now, channels)


def publish_alerts(
    cheapest_fares: DataFrame,
    thresholds: DataFrame,
    outbox: AppendOnlyTable,
    now: datetime,
    channels: Mapping[str, str] = CHANNEL_TEMPLATES,
    check_id: str | None = None,
) -> AlertReport:
    """Write the alerts triggered by ``cheapest_fares`` to the outbox.

    ``check_id`` is the idempotency key and defaults to the check time. Rerunning a check writes no duplicate messages.
    """
    check_id = check_id or to_naive_utc(now).isoformat()
    check_outbox = outbox.labelled(check_id)
    alerts = fare_alerts(cheapest_fares, thresholds)
    messages = alert_messages(alerts, now, channels).withColumns(
        {"check_id": lit(check_id), "checked_at": timestamp_literal(now)}
    )
    check_outbox.append_missing(messages, [*ALERT_KEY, "channel"])
    return AlertReport(
        alerts, check_outbox.read(), summarize_alerts(cheapest_fares, thresholds)
    )
