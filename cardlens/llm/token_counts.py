"""Token counts of whole texts by a tokenizer compiled into a transducer.

Texts are cut into chunks that are counted independently. A chunk's map says
what it adds whatever state it starts in, apart from the word at each end;
one task then composes the maps of a text in order and counts the words that
chunks cut. So a text with spaces is counted in parallel and its maps are short.
A chunk without a space is passed on whole and counted in that task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.pieces import read_vocabulary, transducer

#: Characters of a chunk.
CHUNK = 1 << 18


def token_counts(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8) and n_tokens, both of the whole text.

    ``model_file`` is a sentencepiece BPE model with byte pieces; only the driver reads it.
    Counts equal the library's, without begin, end or other added tokens. A null or empty text has
    no tokens. Repeated rows, and rows without an id, each keep a row. Other columns are ignored.
    """
    vocabulary = read_vocabulary(model_file)
    key = hashlib.sha256(repr(sorted(vocabulary.items())).encode()).hexdigest()

    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = transducer(key, vocabulary)
        for batch in batches:
            found = [counter.chunk(text) for text in batch["part"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], batch["row"], batch["at"],
                 pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int64()),
                 pa.array([x[2] for x in found], pa.string())],
                ["doc_id", "n_bytes", "row", "at", "head", "between", "tail"])

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = transducer(key, vocabulary)
        row, ids, sizes, totals = None, [], [], []
        open_word: list[str] = []
        total = 0

        def closed() -> int:
            return counter.count_words("".join(open_word))

        for batch in batches:
            for doc_id, n_bytes, at_row, head, between, tail in zip(
                    *(batch[c].to_pylist() for c in ("doc_id", "n_bytes", "row", "head", "between", "tail"))):
                if at_row != row:
                    if row is not None:
                        totals.append(total + closed())
                    row, open_word, total = at_row, [" "] if head else [], 0
                    ids.append(doc_id)
                    sizes.append(n_bytes)
                open_word.append(head)
                if between is not None:
                    total += closed() + between
                    open_word = [tail]
            if len(totals) > 10_000:
                yield _counts(ids[:len(totals)], sizes[:len(totals)], totals)
                ids, sizes, totals = ids[len(totals):], sizes[len(totals):], []
        if row is not None:
            totals.append(total + closed())
        yield _counts(ids, sizes, totals)

    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "row",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.length("text") - 1, F.lit(0)) / chunk).cast("int")),
                                 lambda i: F.substring(F.col("text"), i * chunk + 1, F.lit(chunk)))).alias("at", "part"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (parts.mapInArrow(maps, f"doc_id {id_type}, n_bytes long, row long, at int, head string, between long, tail string")
            .repartition("row").sortWithinPartitions("row", "at")
            .mapInArrow(compose, f"doc_id {id_type}, n_bytes long, n_tokens long"))


def _counts(ids: list, sizes: list, totals: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"doc_id": ids, "n_bytes": sizes, "n_tokens": totals})
