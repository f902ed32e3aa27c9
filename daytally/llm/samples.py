"""Bounded, reproducible samples of labelled rows for fitting small models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def bounded_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About `most` rows, never more, chosen by a hash of `key`; all rows if there are fewer.

    The choice doesn't depend on how the rows are partitioned or ordered.
    """
    share = most / max(1, rows.count())
    place = F.xxhash64(F.lit("sample"), key)
    if share < 1:
        rows = rows.where(F.pmod(place, F.lit(_STEPS)) < int(share * _STEPS))
    return rows.orderBy(place, *rows.columns).limit(most)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, learn: Column | None = None) -> pa.Table:
    """Up to `most` rows (text, label) for the driver, from documents with a non-null label.

    Labels are sampled before the join, so the side that is broadcast holds
    at most `most` small rows whatever the size of the tables.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if learn is not None:
        known = known.where(learn)
    known = bounded_rows(known.select("doc_id", F.col(label).alias("label")), "doc_id", most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id").orderBy("doc_id", "label", "text").select("text", "label").toArrow()
