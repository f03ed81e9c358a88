"""Jobs that encode the corpora as subword ids and profile their token lengths."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct

from nichemap.functions.text import clean_text, is_nonempty_after_cleaning
from nichemap.models.classifier import CAPTION_ONLY, THREE_FIELDS
from nichemap.models.subwords import SubwordTokenizer
from nichemap.operators.corpora import with_corrected_text
from nichemap.operators.partitioning import lookup_join
from nichemap.operators.profiling import profile_lengths
from nichemap.plans.corpora import multicolumn_corpus
from nichemap.sources.schemas import BIO, NAME
from nichemap.sources.storage import materialize
from nichemap.sources.tables import read_table

SHORT = CAPTION_ONLY.max_tokens
LONG = THREE_FIELDS.max_tokens

# Public vocabulary files and settings for the default tokenizers.
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
_PUBLIC_TOKENIZERS = {
    WORD_BPE: {"start_id": 49406, "end_id": 49407, "by_word": True},
    PIECE_BPE: {"start_id": 1, "end_id": 2},
}


def public_tokenizer(name: str, folder: str | None = None) -> SubwordTokenizer:
    """Return a default tokenizer from the local `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Give a tokenizer, or set TOKENIZER_DIR to a folder that holds {name}"
        )
    return SubwordTokenizer(
        f"file://{os.path.abspath(folder)}/{name}", **_PUBLIC_TOKENIZERS[name]
    )


def tokenize_corpus(
    spark: SparkSession,
    data_dir: str,
    tokenizer: SubwordTokenizer | None = None,
    length: int = SHORT,
) -> DataFrame:
    """Encode each spell-checked text as fixed-length subword ids with an attention mask."""
    encoded_df = (tokenizer or public_tokenizer(WORD_BPE)).tokenize(
        _texts(spark, data_dir), ["text"], length
    )
    return encoded_df.select("row_id", "input_ids", "attention_mask", "token_count")


def tokenize_three_fields(
    spark: SparkSession,
    data_dir: str,
    tokenizer: SubwordTokenizer | None = None,
    length: int = LONG,
) -> DataFrame:
    """Encode name, bio and text of the three-field corpus as one sequence with an attention mask and segment ids."""
    corpus_df = multicolumn_corpus(spark, data_dir)
    encoded_df = (tokenizer or public_tokenizer(PIECE_BPE)).tokenize(
        corpus_df, [NAME, BIO, "text"], length
    )
    return encoded_df.select(
        "row_id", "input_ids", "attention_mask", "token_type_ids", "token_count"
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizers: Sequence[SubwordTokenizer] = ()
) -> DataFrame:
    """Return each spell-checked text's token length and the corpus coverage when truncating at that length.

    `texts_within` is the fraction of texts at or below that length. `tokens_within` is the fraction of all
    tokens retained if longer texts are truncated to it.
    """
    lengths_df = materialize(_lengths(spark, data_dir, tokenizers), "token-lengths")
    # The windows run over one row per distinct length: fewer than sqrt(2n) rows for a corpus of n tokens.
    tokenizer_window = Window.partitionBy("tokenizer")
    running_window = tokenizer_window.orderBy("length")
    text_count = F.sum("count")
    token_count = F.sum(col("count") * col("length"))
    retained_tokens = token_count.over(running_window) + col("length") * (
        text_count.over(tokenizer_window) - text_count.over(running_window)
    )
    coverage_df = (
        lengths_df.groupBy("tokenizer", "length")
        .count()
        .withColumns(
            {
                "texts_within": text_count.over(running_window)
                / text_count.over(tokenizer_window),
                "tokens_within": retained_tokens / token_count.over(tokenizer_window),
            }
        )
    )
    joined_df = lookup_join(
        lengths_df, materialize(coverage_df, "length-shares"), ["tokenizer", "length"]
    )
    return joined_df.select(*lengths_df.columns, "texts_within", "tokens_within")


def length_percentiles(
    spark: SparkSession, data_dir: str, tokenizers: Sequence[SubwordTokenizer] = ()
) -> DataFrame:
    """Profile the corpus's token lengths for each tokenizer to help choose between a 128- and 512-token limit."""
    capped_df = _lengths(spark, data_dir, tokenizers).withColumn(
        "length", least("length", lit(LONG))
    )
    return profile_lengths(capped_df, ["tokenizer"], SHORT)


def approx_length_percentiles(
    spark: SparkSession, data_dir: str, tokenizer: SubwordTokenizer | None = None
) -> DataFrame:
    """Profile the token lengths of each week's cleaned captions to show how many would be truncated."""
    week_keys = ["iso_year", "iso_week"]
    posts_df = read_table(spark, data_dir, "weekly_posts").where(
        is_nonempty_after_cleaning("media_cn")
    )
    length = (tokenizer or public_tokenizer(WORD_BPE)).length(
        spark, clean_text("media_cn")
    )
    return profile_lengths(
        posts_df.select(*week_keys, length.alias("length")),
        week_keys,
        LONG,
        exact=False,
    )


def _lengths(
    spark: SparkSession, data_dir: str, tokenizers: Sequence[SubwordTokenizer]
) -> DataFrame:
    length_structs = (
        struct(
            lit(tokenizer.name).alias("tokenizer"),
            tokenizer.length(spark, "text").alias("length"),
        )
        for tokenizer in tokenizers or map(public_tokenizer, _PUBLIC_TOKENIZERS)
    )
    return _texts(spark, data_dir).select("row_id", inline(array(*length_structs)))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_corrected_text(read_table(spark, data_dir, "spell_checked"))
