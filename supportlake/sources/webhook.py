"""Delivery of payload documents to a webhook.

Payloads are posted from executors (``mapInPandas``), each with a
deterministic ``Idempotency-Key`` so a retried task cannot make the receiver
apply a payload twice. The result is a delivery log, one row per payload,
which the caller stores once so the sends are not repeated by later actions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.sources.store import VersionedTable, batch_id_now
from supportlake.sources.transport import make_transport

LOG_SCHEMA = "payload_no int, row_count int, idempotency_key string, status string, http_status int"


def idempotency_key(feed: str, body: str) -> str:
    return hashlib.sha256(f"{feed}\n{body}".encode("utf-8")).hexdigest()


def should_send(env: str, hour_now: int, send_from_hour: int) -> bool:
    """Nothing is sent in the staging environment or before the configured hour."""
    return env != "stg" and hour_now >= send_from_hour


def deliver(
    payloads: DataFrame,
    url: str,
    feed: str,
    env: str,
    hour_now: int,
    send_from_hour: int = 0,
    transport: str = "http",
    transport_options: dict | None = None,
) -> DataFrame:
    """Post each ``(payload_no, row_count, body)`` as JSON; returns the delivery log (lazy)."""
    if not should_send(env, hour_now, send_from_hour):
        return payloads.select(
            "payload_no", "row_count",
            F.sha2(F.concat(F.lit(feed + "\n"), F.col("body")), 256).alias("idempotency_key"),
            F.lit("held").alias("status"), F.lit(None).cast("int").alias("http_status"),
        )
    opts = dict(transport_options or {})

    def post(batches):
        import pandas as pd

        client = make_transport(transport, opts)
        for pdf in batches:
            out = []
            for no, count, body in zip(pdf["payload_no"], pdf["row_count"], pdf["body"]):
                key = idempotency_key(feed, body)
                status, _h, _b = client.post(url, body, {"Idempotency-Key": key})
                out.append((int(no), int(count), key, "sent" if 200 <= status < 300 else "failed", int(status)))
            yield pd.DataFrame(out, columns=["payload_no", "row_count", "idempotency_key", "status", "http_status"])

    return payloads.select("payload_no", "row_count", "body").mapInPandas(post, LOG_SCHEMA)


def deliver_unsent(payloads: DataFrame, ledger: VersionedTable, url: str, feed: str, transport: str = "http", transport_options: dict | None = None) -> DataFrame:
    """Post only those payloads that ``ledger`` does not list as accepted, and add the newly accepted ones to it.

    Returns the ledger: the delivery log of every accepted payload with the ``run`` that delivered it, from 1. A refused
    payload holds up no other, and is sent again by the next run. If a run stops before it has written its part of the
    ledger, the next one repeats it under the same idempotency keys.
    """
    accepted = ledger.current()
    run = 1
    if accepted is not None:
        run += accepted.agg(F.max("run")).first()[0] or 0
        key = F.sha2(F.concat(F.lit(feed + "\n"), F.col("body")), 256)
        payloads = payloads.join(accepted.select("idempotency_key"), key == F.col("idempotency_key"), "left_anti")
        if payloads.isEmpty():
            return accepted
    log = deliver(payloads, url, feed, "prod", 24, 0, transport, transport_options)
    return ledger.upsert(log.where("status = 'sent'").withColumn("run", F.lit(run)), ["idempotency_key"], batch_id_now())
