"""Table readers and model loaders shared across jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nichemap.models.classifier import CAPTION_ONLY, THREE_FIELDS, Classifier
from nichemap.models.saving import load_model
from nichemap.models.word_model import from_weight_table
from nichemap.operators.prediction import ENSEMBLE
from nichemap.operators.relational import deduplicate_posts, stack_accounts
from nichemap.sources.parquet_files import Skipped
from nichemap.sources.tables import TableFolder, TableSource, read_table
from nichemap.sources.weekly import MAIN_FEED, WeeklySource, WeekTable, DateOrWeek

# Default run date for jobs and reports. The CLI always passes an explicit date.
DEFAULT_RUN_DATE = date(2024, 12, 30)

# Input settings for each model in the `model_weights` table.
SUPPLIED_MODELS = {
    "fields": THREE_FIELDS,
    "text_a": CAPTION_ONLY,
    "text_b": CAPTION_ONLY,
}

_WEEKLY_TABLES = ("weekly_profiles", "weekly_posts")
_SERVICE_TABLES = ("connected_profiles", "connected_posts", "members")


@dataclass(frozen=True)
class CollectedData:
    """Profiles and posts, each unioned across the weekly collection and the connected accounts."""

    profiles: DataFrame
    posts: DataFrame
    skipped: Skipped = Skipped()


@dataclass(frozen=True)
class AccountSources:
    """Data sources for the weekly job: the weekly collection plus the connected account and member tables."""

    profiles: WeeklySource
    posts: WeeklySource
    tables: TableSource
    table_names: tuple[str, ...] = _SERVICE_TABLES

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> "AccountSources":
        """Create sources from a directory that stores all inputs as flat tables."""
        weekly_sources = (
            WeekTable(read_table(spark, data_dir, name)) for name in _WEEKLY_TABLES
        )
        return cls(
            *weekly_sources,
            TableFolder(spark, data_dir),
            _WEEKLY_TABLES + _SERVICE_TABLES,
        )

    def check(self) -> None:
        """Raise if any table read from `tables` is missing or lacks a column declared in its schema."""
        for name in self.table_names:
            self.tables.check(name)

    def read_week(
        self,
        week: DateOrWeek,
        dedup_connected: bool = False,
        feed: str = MAIN_FEED,
        required: Sequence[str] | None = None,
    ) -> CollectedData:
        """Read one week of a feed plus all connected account rows, optionally deduplicating connected posts."""
        profiles = self.profiles.read(week, feed, required)
        posts = self.posts.read(week, feed, required)
        connected_posts = self.tables.read("connected_posts")
        if dedup_connected:
            connected_posts = deduplicate_posts(
                connected_posts.select("acnt_id", "media_id", "media_cn")
            )
        return CollectedData(
            stack_accounts(profiles.rows, self.tables.read("connected_profiles")),
            stack_accounts(posts.rows, connected_posts),
            profiles.skipped + posts.skipped,
        )


def read_collected_data(spark: SparkSession, data_dir: str) -> CollectedData:
    """Read profiles and posts across all feeds, weeks and connected accounts."""

    def union_sources(entity: str) -> DataFrame:
        return stack_accounts(
            *(
                read_table(spark, data_dir, f"{source}_{entity}")
                for source in ("weekly", "connected")
            )
        )

    return CollectedData(union_sources("profiles"), union_sources("posts"))


def read_weekly_collection(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the weekly profiles and posts across all feeds and weeks."""
    return read_table(spark, data_dir, "weekly_profiles"), read_table(
        spark, data_dir, "weekly_posts"
    )


def read_corpus_sheets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the manually reviewed labels and their spell-checked texts."""
    return read_table(spark, data_dir, "reviewed_labels"), read_table(
        spark, data_dir, "spell_checked"
    )


def read_chat_calls(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Read the logged chat model calls for one task, either 'label' or 'augment'."""
    return read_table(spark, data_dir, "chat_replies").where(col("task") == task)


def load_supplied_model(
    spark: SparkSession, data_dir: str, name: str = "fields"
) -> Classifier:
    """Load one of the `SUPPLIED_MODELS` from the `model_weights` table."""
    weights = read_table(spark, data_dir, "model_weights").where(
        col("model_nm") == name
    )
    return from_weight_table(weights, SUPPLIED_MODELS[name])


def load_caption_models(
    spark: SparkSession, data_dir: str, model_dirs: Sequence[str] = ()
) -> dict[str, Classifier]:
    """Load an ensemble's models from `model_dirs`, keyed by name. Defaults to the supplied caption-only models.

    A saved model is keyed by its directory name, or by its full path if the name is ambiguous.
    """
    if not model_dirs:
        names = (
            name
            for name, settings in SUPPLIED_MODELS.items()
            if not settings.three_fields
        )
        return {name: load_supplied_model(spark, data_dir, name) for name in names}
    names = {path: path.rstrip("/").rpartition("/")[2] for path in sorted(model_dirs)}
    used_names = [*names.values(), ENSEMBLE]
    return {
        name if used_names.count(name) == 1 else f"{path.rstrip('/')}/": load_model(
            spark, path, reads=CAPTION_ONLY
        )
        for path, name in names.items()
    }
