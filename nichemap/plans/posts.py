"""Post-level text cleaning and classification."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nichemap.functions.text import clean_text
from nichemap.models.neural import CPU_ONLY
from nichemap.models.saving import load_model
from nichemap.operators import pairing
from nichemap.operators.pairing import (
    PARTITION_ACCOUNT_KEYS,
    classify_pairs,
    get_first_pairs,
    build_profile_post_pairs,
)
from nichemap.operators.partitioning import many_to_many_join
from nichemap.operators.prediction import (
    ENSEMBLE,
    PREDICTION_COLUMNS,
    score_ensemble,
    with_prediction,
)
from nichemap.operators.relational import stack_accounts
from nichemap.plans.inputs import (
    DEFAULT_RUN_DATE,
    load_caption_models,
    load_supplied_model,
    read_weekly_collection,
)
from nichemap.sources.schemas import BIO, CAPTION, FOLDER, NAME
from nichemap.sources.tables import read_table
from nichemap.sources.weekly import MAIN_FEED, WeekTable
from nichemap.taxonomy import LABELS

_POST_COLUMNS = (*PARTITION_ACCOUNT_KEYS, "acnt_nm", "media_id")
_CORPUS_LABEL_RENAMES = {
    "top_label_idx": "predicted_label",
    "top_label": "single_label",
}


def clean_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw caption with the cleaned text that all models and prompts use as input."""
    posts = read_table(spark, data_dir, "weekly_posts")
    return posts.select("media_id", "media_cn", clean_text("media_cn").alias(CAPTION))


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each collected post against all labels using its caption, account name and bio."""
    pairs = build_profile_post_pairs(*read_weekly_collection(spark, data_dir))
    return classify_pairs(pairs, load_supplied_model(spark, data_dir)).select(
        *_POST_COLUMNS, *PREDICTION_COLUMNS
    )


def ensemble_label_posts(
    spark: SparkSession, data_dir: str, model_dirs: Sequence[str] = ()
) -> DataFrame:
    """Label each collected post with a soft-voting ensemble of saved or supplied caption-only models.

    Posts are scored before the profile join to avoid repeating inference for accounts with multiple profile rows.
    """
    profiles, posts = read_weekly_collection(spark, data_dir)
    models = load_caption_models(spark, data_dir, model_dirs)
    scored = score_ensemble(
        pairing.select_valid_posts(posts, PARTITION_ACCOUNT_KEYS), CAPTION, models
    )
    result_columns = (*_CORPUS_LABEL_RENAMES, "top_prob")
    predictions = with_prediction(scored, LABELS, ENSEMBLE).select(
        *PARTITION_ACCOUNT_KEYS, "media_id", *result_columns
    )
    handles = profiles.where(pairing.has_profile_text()).select(
        *PARTITION_ACCOUNT_KEYS, "acnt_nm"
    )
    pairs = many_to_many_join(
        predictions, handles, PARTITION_ACCOUNT_KEYS, like=posts, partners_like=profiles
    )
    return pairs.select(*_POST_COLUMNS, *result_columns).withColumnsRenamed(
        _CORPUS_LABEL_RENAMES
    )


def trial_run_posts(spark: SparkSession, data_dir: str, count: int = 300) -> DataFrame:
    """Score only the first `count` valid profile-post pairs as a smoke test before a full run."""
    profiles, posts = (
        read_table(spark, data_dir, name)
        for name in ("weekly_profiles", "weekly_posts")
    )
    classified = classify_pairs(
        get_first_pairs(profiles, posts, count), load_supplied_model(spark, data_dir)
    )
    preview = classified.select(
        "trial_no",
        *PARTITION_ACCOUNT_KEYS,
        "media_id",
        NAME,
        BIO,
        CAPTION,
        *_CORPUS_LABEL_RENAMES
    )
    return preview.withColumnsRenamed(_CORPUS_LABEL_RENAMES)


def score_all_posts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    providers: Sequence[str] = CPU_ONLY,
) -> DataFrame:
    """Score the weekly and connected posts with a saved model, such as an exported transformer.

    As in the weekly job, each post is joined to its account's connected profiles and to its weekly profiles in the
    same partition. Connected posts have no feed or week, so they use the main feed for the week of `run_date`.
    """
    weekly_profiles, weekly_posts = read_weekly_collection(spark, data_dir)
    connected_tables = (
        read_table(spark, data_dir, name)
        for name in ("connected_profiles", "connected_posts")
    )
    profiles, posts = map(stack_accounts, connected_tables)
    pairs = stack_accounts(
        build_profile_post_pairs(weekly_profiles, weekly_posts),
        build_profile_post_pairs(
            profiles, stack_accounts(weekly_posts, posts), ["acnt_id"], carried=FOLDER
        ),
        build_profile_post_pairs(
            WeekTable(weekly_profiles).read(run_date, MAIN_FEED).rows,
            posts,
            ["acnt_id"],
        ),
    )
    return classify_pairs(
        pairs, load_model(spark, model_dir, providers=providers)
    ).select(*_POST_COLUMNS, *PREDICTION_COLUMNS)
