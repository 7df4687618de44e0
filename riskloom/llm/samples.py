"""Bounded samples of labelled texts for fitting a classifier on the planning machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHARES = 1 << 20
#: Passages taken from a text that is too long to be fetched whole.
_PASSAGES = 16


def spread_passages(text: Column, chars: int) -> Column:
    """The whole text, or passages from its start to its end, equally far apart, of about ``chars`` characters in all."""
    size, part = F.length(text), max(1, chars // _PASSAGES)
    starts = F.transform(F.sequence(F.lit(0), F.lit(_PASSAGES - 1)), lambda i: F.floor(i * (size - part) / (_PASSAGES - 1)).cast("int"))
    return F.when(size <= chars, text).otherwise(
        F.array_join(F.transform(starts, lambda start: F.substring(text, start + 1, F.lit(part))), "\n"))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, chars: int) -> tuple[list[str], list, dict]:
    """Texts and labels of about ``per_label`` documents of each label, and how many each label has.

    ``labels`` has doc_id and label.  Documents are chosen by a hash of their doc_id, so the
    same tables give the same sample, which never exceeds twice its expected size.  Of a longer
    text, passages spread over all of it are fetched, ``chars`` characters in all.
    """
    labels = labels.where("doc_id is not null and label is not null")
    totals = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return [], [], {}
    share = F.create_map(*[F.lit(x) for label, n in totals.items()
                           for x in (label, min(_SHARES, -(-per_label * _SHARES // n)))])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)) < share[F.col("label")]).dropDuplicates(["doc_id"])
    chosen = chosen.limit(2 * per_label * len(totals))
    rows = (docs.where("text is not null").select("doc_id", spread_passages(F.col("text"), chars).alias("text"))
            .join(F.broadcast(chosen), "doc_id").collect())
    rows.sort(key=lambda r: (str(r["doc_id"]), r["text"]))
    return [r["text"] for r in rows], [r["label"] for r in rows], totals
