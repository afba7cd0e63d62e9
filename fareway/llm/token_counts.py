"""Count tokens, merging only words that aren't a token by themselves.

Which vocabulary strings encode alone as one token is proven once, before the
job starts: each is encoded and must give exactly its own id.  A word on that
list counts one without any merging.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.shipping import ship_by_value
from fareway.llm.tokens import TextEncoder, id_encoder, load_tokenizer, tokenizer_path
from fareway.workspace import read_table

TOKEN_LIMIT = 1024


def whole_tokens(definition: str) -> frozenset[str]:
    """The vocabulary strings that the tokenizer turns into a single token."""
    tokenizer = load_tokenizer(definition)
    ids = sorted(json.loads(definition)["model"]["vocab"].values())
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(text for i, text, e in zip(ids, texts, encoded) if e.ids == [i])


def counter(definition: str, whole: frozenset[str]):
    """A column function from text to its number of tokens."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = id_encoder(load_tokenizer(definition))

        def tokens_of(text):
            return 1 if text in whole else len(ids_of(text))

        encode = TextEncoder(tokens_of, sum)
        for texts in batches:
            yield pa.array([encode(text) if text else 0 for text in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "long")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document (doc_id, text), and whether it is over the limit.

    A null or empty text has no tokens.  Repeated rows are counted each time,
    other columns are ignored and an empty table gives an empty result.
    Special strings inside a text count as the tokenizer treats them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    count = counter(definition, whole_tokens(definition))
    return docs.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def documents_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))


ship_by_value(__name__)
