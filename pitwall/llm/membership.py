"""A table of keys as bits of a fixed size, to leave out rows before a join that they can't match.

The bits never miss a key and only sometimes pass one that the table lacks, so
the join after them stays exact. They are always as large, however long the table
is; the fuller they are, the more rows they let through.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The bits take 4 MB.
BITS = 25


class Members(NamedTuple):
    """Each key sets two bits, given by two parts of its hash."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> Members:
        """From a table whose only column is a well-mixed 64-bit hash; at most ``2 ** (BITS - 6)`` rows are collected."""
        (name,) = keys.columns
        mask = (1 << BITS) - 1
        bit = keys.select(F.explode(F.array(F.col(name).bitwiseAND(mask), F.shiftrightunsigned(name, BITS).bitwiseAND(mask))).alias("bit"))
        word = F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")
        rows = bit.groupBy(F.shiftright("bit", 6).alias("word")).agg(word).toArrow()
        words = np.zeros(1 << BITS - 6, np.uint64)
        words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be one of the keys."""
        found = np.ones(len(hashes), bool)
        for shift in (0, BITS):
            bit = hashes.view(np.uint64) >> np.uint64(shift) & np.uint64((1 << BITS) - 1)
            found &= self.words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
        return found

    def passes(self, key: Column) -> Column:
        """``may_hold`` for a column of hashes; a NULL never passes."""
        return F.arrow_udf(lambda keys: pa.array(self.may_hold(keys.fill_null(0).to_numpy()) & keys.is_valid().to_numpy(False)), "boolean")(key)


def without(rows: DataFrame, key: Column, left_out: DataFrame) -> DataFrame:
    """``rows`` whose ``key``, a 64-bit hash, is not in the only column of ``left_out``; a NULL key stays.

    Only rows that may be left out take part in the join, so the others, as a rule
    nearly all, are not moved.
    """
    (name,) = left_out.columns
    may_go = Members.of(left_out).passes(key)
    asked = rows.where(may_go).select(F.struct("*").alias("row"), key.alias(name))
    stay = asked.join(left_out.distinct().hint("shuffle_hash"), name, "left_anti").select("row.*")
    return rows.where(~may_go).unionByName(stay)
