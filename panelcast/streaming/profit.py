"""Streaming block summaries and profit predictions for trade bars."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.catalog import job, query
from panelcast.models.trees import load_model, predict
from panelcast.operators.blocks import summarize_closed_blocks, combine_block_totals
from panelcast.operators.joins import build_key_filter
from panelcast.operators.keyed_table import KeyedTable
from panelcast.operators.projection import has_no_null
from panelcast.plans.bar_features import (
    summarize_blocks,
    join_previous_block_summary,
    build_base_features,
    parsed_bars,
    aggregate_block_profits,
)
from panelcast.plans.bars import filter_valid_bars
from panelcast.plans.profit_backtest import PROFIT_FOREST
from panelcast.plans.profit_folds import (
    FEATURE_COLUMNS,
    build_model_rows,
    staged,
    years_before,
)
from panelcast.sources.readers import create_local_dataframe, read_table
from panelcast.sources.schemas import TRADE_BARS
from panelcast.sources.workspace import checkpoint, new_temp_path
from panelcast.streaming.runner import (
    SourceOptions,
    StreamingResult,
    get_batch_tag,
    start_upsert_stream,
    read_stream,
    start,
)

# The live model scores bars from this year onward and is trained on all earlier years.
FIRST_LIVE_YEAR = 2015
_MAX_YEAR_EXCLUSIVE = 10_000

_BLOCK_KEYS = ["trade_id", "block_index"]
_ARRIVAL_KEYS = ["batch_id", "row_id"]
_PREDICTIONS_SCHEMA = "batch_id bigint, row_id bigint, trade_id bigint, bar_num int, profit int, p_last int, prediction double"


class LiveScorer:
    """Maintains an up-to-date prediction for every live bar, even when bars arrive out of order.

    A bar's features depend on the previous block, which may close or be revised at any later time. Each batch
    therefore logs its live bars and block totals, then rescores the logged bars of the affected blocks: those that
    received new bars, and those that follow an updated block. Pending bars are stored in Parquet rather than in
    streaming state, so every step is a join or an aggregation, and no trade has to fit into a single task.

    Both logs are stored in a bounded number of folders and sorted by trade, so a batch reads only the parts that may
    contain its trades.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: PipelineModel | None,
        output_path: str,
        first_year: int,
        most_folders: int = 16,
    ):
        self._model = model
        self._first_year = first_year

        def create_table(
            name: str, schema: str | StructType, keys: list[str]
        ) -> KeyedTable:
            return KeyedTable(
                spark,
                f"{output_path}/{name}",
                schema,
                keys,
                most_change_sets=most_folders - 1,
            )

        empty_bars, empty_totals = self._entries(
            create_local_dataframe(spark, [], TRADE_BARS.schema), batch_id=0
        )
        self.bar_log = create_table(
            "bars", empty_bars.schema, [*_BLOCK_KEYS, *_ARRIVAL_KEYS]
        )
        self.totals_log = create_table(
            "totals", empty_totals.schema, [*_BLOCK_KEYS, "batch_id"]
        )
        self._table = create_table("table", _PREDICTIONS_SCHEMA, _ARRIVAL_KEYS)

    def add_batch(self, bars: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of raw bars. This is idempotent: replaying the same batch writes nothing."""
        tag = get_batch_tag(bars, batch_id)
        for log, entries in zip(
            (self.bar_log, self.totals_log), self._entries(bars, batch_id)
        ):
            log.merge(entries, tag=tag)
        logged_bars = self.bar_log.written_rows()
        logged_totals = self.totals_log.written_rows()

        is_new = F.col("batch_id") == batch_id
        affected_keys = _shift_block_keys(logged_bars.filter(is_new), 0).union(
            _shift_block_keys(logged_totals.filter(is_new), 1)
        )
        affected_keys = checkpoint(affected_keys.distinct())
        bars_to_score = build_key_filter(affected_keys)(logged_bars)
        totals = build_key_filter(_shift_block_keys(affected_keys, -1))(logged_totals)
        features = join_previous_block_summary(
            bars_to_score,
            summarize_closed_blocks(combine_block_totals(totals, ["trade_id"])),
        )

        # A revision can also make a feature null by overflowing 32 bits. Such a bar is zero-filled and passed through
        # the model only so that the merge deletes its stored prediction.
        flagged_features = features.withColumn(
            "unusable", ~has_no_null(features.columns)
        ).fillna(0, FEATURE_COLUMNS)
        self._table.merge(
            predict(self._model, flagged_features), delete_if=F.col("unusable"), tag=tag
        )

    def predictions(self) -> DataFrame:
        """Return one prediction for each live bar whose features are currently complete."""
        return self._table.read().drop(*_ARRIVAL_KEYS)

    def _entries(self, bars: DataFrame, batch_id: int) -> list[DataFrame]:
        """Build a batch's entries for the bar log and the totals log."""
        valid_bars = filter_valid_bars(bars)
        live_features = build_base_features(
            parsed_bars(valid_bars, years=range(self._first_year, _MAX_YEAR_EXCLUSIVE))
        )
        entries = live_features.withColumn(
            "row_id", F.monotonically_increasing_id()
        ), aggregate_block_profits(valid_bars)
        return [
            df.withColumn("batch_id", F.lit(batch_id).cast("bigint")) for df in entries
        ]


def _shift_block_keys(df: DataFrame, offset: int) -> DataFrame:
    return df.select("trade_id", (F.col("block_index") + offset).alias("block_index"))


@job
def follow_block_summaries(
    spark: SparkSession,
    bars_path: str,
    output_path: str,
    intake: SourceOptions = SourceOptions(),
) -> StreamingResult:
    """Emit each ten-bar profit summary once its closing bar arrives, and update it for late-arriving bars."""
    return start_upsert_stream(
        summarize_blocks(read_stream(spark, bars_path, TRADE_BARS, intake)),
        _BLOCK_KEYS,
        output_path,
        intake,
    )


@job
def train_live_model(
    spark: SparkSession,
    bars_path: str,
    output_path: str,
    input_format: str | None = None,
    first_year: int = FIRST_LIVE_YEAR,
) -> str:
    """Fit the profit random forest on the years before ``first_year`` and save it to ``<output_path>/model``.

    Returns the model's path. If the training set is empty, the model predicts null.
    """
    with staged(
        build_model_rows(
            read_table(spark, bars_path, TRADE_BARS, input_format),
            years_before(first_year),
        )
    ) as train:
        return PROFIT_FOREST.fit(train).save(f"{output_path}/model")


@job
def follow_profit_predictions(
    spark: SparkSession,
    bars_path: str,
    model_path: str | None,
    output_path: str,
    first_year: int = FIRST_LIVE_YEAR,
    intake: SourceOptions = SourceOptions(),
) -> StreamingResult:
    """Score bars from ``first_year`` onward with a saved model, rescoring them when their previous block changes."""
    scorer = LiveScorer(spark, load_model(model_path), output_path, first_year)
    writer = read_stream(spark, bars_path, TRADE_BARS, intake).writeStream.foreachBatch(
        scorer.add_batch
    )
    return StreamingResult([start(writer, output_path, intake)], scorer.predictions)


@query
def stream_bar_block_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit summary of every closed ten-bar block from a stream."""
    return follow_block_summaries(
        spark, TRADE_BARS.path(data_dir), new_temp_path(spark, "live-blocks")
    ).wait()


@query
def stream_profit_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed bars from 2015 onward with a saved random forest trained on earlier years."""
    bars_path = TRADE_BARS.path(data_dir)
    output_path = new_temp_path(spark, "live-predictions")
    model_path = train_live_model(spark, bars_path, output_path)
    return follow_profit_predictions(spark, bars_path, model_path, output_path).wait()
