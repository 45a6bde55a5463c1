"""Documents packed into training sequences of a fixed length.

Every sequence has several capacities: tokens, documents and attention cost
(the sum of squared piece lengths). Pieces go, longest first, to the open
sequence that has room in every one and is left with the smallest weighted norm
of residual capacities.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.components import save

SEQUENCE_TOKENS = 1024
MAX_DOCUMENTS = 256
# Weights of the residual tokens, documents and attention cost in the norm.
WEIGHTS = (1.0, 0.001, 0.001)
# Pieces that are packed together. Each such group ends with about one part-filled sequence.
GROUP_PIECES = 8192
END_OF_TEXT = 2

# Strings that are one token wherever a text holds them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# Splits of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenize_pieces(docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE_TOKENS,
                    end_id: int = END_OF_TEXT) -> DataFrame:
    """Cut every document into pieces of at most ``length`` tokens, its closing ``end_id`` included.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` are little-endian
    unsigned 32-bit numbers. Only the first piece can be shorter than ``length``.
    Null text counts as empty: one piece with ``end_id`` alone. A special
    token written out in a text is that one token. Repeated rows are cut again, and
    other columns are ignored. ``vocabulary`` is the path of a vocabulary's ``.tiktoken`` and ``.json``
    files without their ending; it defaults to ``byte_bpe_50k`` in the folder that
    ``TOKENIZER_DIR`` names. Their content travels with the job.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{vocabulary}.tiktoken", "rb") as lines, open(f"{vocabulary}.json", encoding="utf-8") as whole:
        ranks, tokenizer = lines.read(), whole.read()
    size = length

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken
        pairs = (line.split() for line in ranks.splitlines() if line)
        encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, special_tokens=SPECIAL_TOKENS,
                                     mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # its pattern can't match hundreds of thousands of blanks in a row
                from tokenizers import Tokenizer
                return Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids

        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                starts = [0, *range((len(ids) - 1) % size + 1, len(ids), size)]
                out += [(doc_id, i, a, b - a, ids[a:b].tobytes())
                        for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS, max_documents: int = MAX_DOCUMENTS,
             max_cost: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` for pieces of the given lengths, each at most ``capacity``.

    A piece whose own cost is over ``max_cost`` (by default ``capacity`` squared)
    gets a sequence to itself.
    """
    limits = np.array([capacity, max_documents, max_cost or capacity**2], float)
    left = np.zeros((3, len(lengths)))
    bins, offsets, opened = np.zeros(len(lengths), int), np.zeros(len(lengths), int), 0
    weights = (np.array(WEIGHTS) / limits**2)[:, None]
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2], float)[:, None]
        rest = left[:, :opened] - need
        norm = np.where((rest >= 0).all(0), (rest * rest * weights).sum(0), np.inf)
        chosen = int(norm.argmin()) if opened else 0
        if not opened or norm[chosen] == np.inf:
            chosen, opened = opened, opened + 1
            left[:, chosen] = limits
        bins[i], offsets[i] = chosen, capacity - left[0, chosen]
        left[:, chosen] -= need[:, 0]
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, max_documents: int = MAX_DOCUMENTS,
                max_cost: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; column ``length`` holds their tokens.

    Pieces are dealt at random into groups of about 8,192, which are packed side
    by side; full pieces are sequences already. All other columns are carried along.
    """
    saved = save(pieces.select(F.struct(*[pieces[c] for c in pieces.columns]).alias("row")))
    numbered = saved.select("row", F.monotonically_increasing_id().alias("number"), F.col("row.length").alias("length"))
    full = numbered.where(F.col("length") >= capacity).select("row.*", F.col("number").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = numbered.where(F.col("length") < capacity)
    groups = -(-short.count() // GROUP_PIECES) or 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("number", ignore_index=True)
        bins, offsets = best_fit(group["length"].to_numpy(), capacity, max_documents, max_cost)
        first = np.full(len(group), -1)
        first[bins[::-1]] = np.arange(len(group))[::-1]
        return pd.DataFrame({"number": group["number"], "sequence_id": group["number"].to_numpy()[first[bins]], "offset": offsets})

    placed = short.select("number", "length").groupBy(F.pmod(F.xxhash64("number"), F.lit(groups)).alias("group")).applyInPandas(
        lambda group: pack(group), "number long, sequence_id long, offset long")
    return full.union(short.join(placed, "number").select("row.*", "sequence_id", "offset"))
