"""Token counts of whole texts by rank-synchronous array merging."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergrain.llm.merges import pair_merges
from ordergrain.llm.text_arrays import blocks, utf8_column


def folded(text: str) -> str:
    """Composed and lower-cased character by character, as the lower-casing vocabularies want it."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Adds ``name``: the number of tokens of each text, without begin or end tokens.

    tokenizer_file: a ``tokenizers`` JSON file with byte-pair merges, lower-casing and word ends,
    read once on the driver.  A special string inside a text is one token.  A null or empty text
    has 0 tokens; repeated rows are counted each; texts of any length are counted whole; a column
    that is already called ``name`` is replaced; an empty table stays empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        file_text = file.read()

    @F.arrow_udf("bigint")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = pair_merges(file_text)
        for column in columns:
            found = [np.zeros(0, np.int64)]
            for a, b in blocks(utf8_column(column)[1]):
                # special strings are matched in the text as written
                texts = [t or "" for t in column.slice(a, b - a).to_pylist()]
                found.append(merges.count(texts, folded))
            yield pa.array(np.concatenate(found))

    return docs.withColumn(name, counted(F.col(text)))
