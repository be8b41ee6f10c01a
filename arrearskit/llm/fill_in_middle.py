"""Rearrange documents so that a language model learns to fill in their middle.

One match of the pattern ``(unit)*`` over a whole text keeps the end of every
repetition.  Their number and the ends at two drawn positions are all that a cut
needs, so no text is walked unit by unit.  A unit is a character by default; any
other pattern works, such as ``\\X`` for what readers see as one character.

The draws depend on the seed and the document's id alone, so a repeated job cuts
each document at the same places.

Defined results: a null text counts as empty; an empty text, one that holds a mark
already and one that the units don't cover stay plain (the last with a null ``n``);
rows repeated under one id are cut alike, and null ids share one draw.  While a
text is matched it takes about 250 bytes of memory for each of its characters.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from arrearskit.llm.arrow_map import append_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

ARRANGED = StructType([StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
                       StructField("middle_chars", LongType()), StructField("arranged", StringType())])


def _draws(seed: int, doc_id: int | str | None) -> list[int]:
    """Four numbers of 32 bits."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4]) for at in range(0, 16, 4)]


def arrange(text: str, draws: list[int], units: regex.Pattern, rate: int, suffix_first: int) -> tuple:
    """(n, form, prefix_chars, middle_chars, arranged) of one text; ``units`` matches ``(unit)*``."""
    match = units.fullmatch(text)
    if match is None:
        return None, "plain", None, None, text
    ends = match.ends(1)
    n = len(ends)
    if not n or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = sorted(draw % (n + 1) for draw in draws[:2])
    ends.append(0)  # where a cut before the first unit lies
    start, end = ends[first - 1], ends[second - 1]
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def rearrange(docs: DataFrame, unit: str = "(?s:.)", seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) with the columns of ``ARRANGED``.

    ``rate`` percent of the documents are cut; of these, ``suffix_first`` percent
    get their suffix before the prefix (form ``spm``), the others after it (``psm``).
    """
    pattern = f"({unit})*"

    def compute(ids: pa.Array, texts: pa.Array) -> list:
        units = regex.compile(pattern)
        rows = [arrange(text.as_py() or "", _draws(seed, doc_id), units, rate, suffix_first)
                for doc_id, text in zip(ids.to_pylist(), texts, strict=True)]
        return list(zip(*rows, strict=True)) if rows else [[] for _ in ARRANGED]

    return append_columns(docs, ["doc_id", "text"], ARRANGED.fields, compute)


def restore(arranged: Column, form: Column) -> Column:
    """The text that an arranged one was made from."""
    body = F.substring(arranged, len(PREFIX) + 1, 2**31 - 1)
    middle = F.substring_index(body, MIDDLE, -1)
    outer = F.substring_index(body, MIDDLE, 1)
    return (F.when(form == "psm", F.concat(F.substring_index(outer, SUFFIX, 1), middle, F.substring_index(outer, SUFFIX, -1)))
            .when(form == "spm", F.concat(F.substring_index(outer, PREFIX, -1), middle, F.substring_index(outer, PREFIX, 1)))
            .otherwise(arranged))
