"""Corpus-wide tables keyed by a unit of text, and their per-document sums.

``look_up`` joins such a table to the unit frequencies of every document. Units
that make up at least one in ``FREQUENT`` of all occurrences number
``FREQUENT`` at most, however large the corpus, so their values go to every task
and are summed where the text is read. All other units take part in an ordinary
join. Both ways give the same sums; the split keeps a word that occurs in
every document from becoming a hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on the number of units whose values are sent to every task.
FREQUENT = 1_000_000

# Distinct units that a task counts before it hands them on.
HELD = 400_000

# Texts whose units are looked up at once.
TOGETHER = 500

Split = Callable[[str], list]


def unit_counts(texts: DataFrame, split: Split) -> DataFrame:
    """``unit, n``: how often each unit occurs in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def release() -> pa.RecordBatch:
            units, n = pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())
            held.clear()
            return pa.record_batch([units, n], names=["unit", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.update(split(text))
                if len(held) > HELD:
                    yield release()
        yield release()

    counted = texts.select("text").mapInArrow(count, "unit string, n long")
    return counted.groupBy("unit").agg(F.sum("n").alias("n"))


def frequent_values(lexicon: DataFrame, values: Sequence[str]) -> tuple[dict[str, int], np.ndarray]:
    """The units that hold at least one in ``FREQUENT`` of all occurrences, each with its row of values."""
    total = lexicon.agg(F.sum("n")).first()[0] or 0
    table = lexicon.where(F.col("n") * FREQUENT >= total).select("unit", *values).toArrow()
    rows = np.stack([table.column(v).to_numpy().astype(float) for v in values], axis=1)
    return dict(zip(table.column("unit").to_pylist(), range(len(rows)))), rows


def look_up(
    texts: DataFrame, split: Split, lexicon: DataFrame, values: Sequence[str], frequent: tuple[dict[str, int], np.ndarray]
) -> DataFrame:
    """Per document the sums of ``values`` over its units, with ``n_bytes`` and ``n_units``.

    ``lexicon`` holds every unit of ``texts`` with the numeric columns
    ``values``. Documents without units have sums of 0.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, unit string, times double, n_bytes long, n_units long" + "".join(
        f", {v} double" for v in values
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_of, value_rows = known.value
        for whole in batches:
            for begin in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(begin, TOGETHER)
                texts = batch.column("text").to_pylist()
                counts = [Counter(split(text)) for text in texts]
                units = list(chain.from_iterable(counts))
                times = np.fromiter(chain.from_iterable(own.values() for own in counts), float, len(units))
                row = np.repeat(np.arange(len(texts)), [len(own) for own in counts])
                place = np.fromiter(map(row_of.get, units, repeat(-1)), np.int64, len(units))
                here, rare = np.flatnonzero(place >= 0), place < 0
                sums = [np.bincount(row[here], times[here] * own[place[here]], len(texts)) for own in value_rows.T]
                none = np.zeros(int(rare.sum()), np.int64)
                # No unit holds a space between two other characters, so the keys of the texts match nothing.
                keys = [*compress(units, rare.tolist()), *(f"{k} ." for k in range(begin, begin + len(texts)))]
                columns = [
                    batch.column("doc_id").take(pa.array(np.append(row[rare], np.arange(len(texts))))),
                    pa.array(keys, pa.string()),
                    pa.array(np.append(times[rare], np.zeros(len(texts)))),
                    pa.array(np.append(none, [len(text.encode("utf-8", "replace")) for text in texts]).astype(np.int64)),
                    pa.array(np.append(none, [own.total() for own in counts]).astype(np.int64)),
                    *(pa.array(np.append(none.astype(float), own)) for own in sums),
                ]
                yield pa.record_batch(columns, names=["doc_id", "unit", "times", "n_bytes", "n_units", *values])

    found = lexicon.select("unit", *(F.col(v).alias(f"unit_{v}") for v in values))
    return (
        texts.mapInArrow(read, schema)
        .join(found, "unit", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sum("n_units").alias("n_units"),
            *(
                F.sum(F.col(v) + F.col("times") * F.coalesce(F.col(f"unit_{v}"), F.lit(0.0))).alias(v)
                for v in values
            ),
        )
    )
