"""Symbol directory lookups: company tagging, watchlists and envelope enrichment."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars import schemas
from tickbars.operators.joins import fits, small_side

UNKNOWN = "Unknown"

# Upper bound on directory rows for attaching the directory to each envelope
# as one value; beyond it enrichment explodes, joins and regroups.
MAX_MAP_ROWS = 200_000


def unique_directory(directory: DataFrame) -> DataFrame:
    """One company per symbol (the smallest name if a symbol was listed twice)."""
    return directory.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.min("company").alias("company")
    )


def company_lookup(ticks: DataFrame, directory: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Set each tick's company from the directory by exact symbol, else `default`.

    A left join on a directory made unique by symbol: no tick is dropped or
    repeated. The carried company is replaced, also when present.
    """
    names = small_side(unique_directory(directory).withColumnRenamed("company", "_listed_company"))
    joined = ticks.join(names, on="symbol", how="left")
    return joined.withColumn("company", F.coalesce(F.col("_listed_company"), F.lit(default))).select(
        *ticks.columns
    )


def watchlist_filter(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Ticks whose symbol equals a watchlist symbol exactly (no trimming, no case folding)."""
    symbols = small_side(watchlist.select("symbol").where(F.col("symbol").isNotNull()).distinct())
    return ticks.join(symbols, on="symbol", how="left_semi").select(*ticks.columns)


def listed_companies(directory: DataFrame, default: str = UNKNOWN) -> Callable[[Column], Column]:
    """A function from an array of symbols to the array of their companies, `default` where one is not listed.

    Spark searches a map entry by entry and copies it with every row, so either
    would make a lookup cost as much as the directory is long. The lookup
    therefore runs on Arrow arrays, by hashing a whole batch of symbols at once.
    """
    rows = unique_directory(directory).toArrow()  # bounded by MAX_MAP_ROWS
    symbols, companies = (rows[c].combine_chunks().cast(pa.string()) for c in ("symbol", "company"))

    @F.arrow_udf("array<string>")
    def companies_of(traded: pa.Array) -> pa.Array:
        found = companies.take(pc.index_in(traded.flatten().cast(pa.string()), value_set=symbols))
        ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(traded), 0))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
        return pa.ListArray.from_arrays(offsets, pc.fill_null(found, default), mask=traded.is_null())

    return companies_of


def enrich_trades(trades: Column, companies: Column) -> Column:
    """Trade array with each element's company replaced by that of `companies` at its place."""
    return F.zip_with(
        trades,
        companies,
        lambda t, company: F.when(t.isNull(), t).otherwise(
            F.struct(*[t.getField(c).alias(c) for c in ("c", "p", "s", "t", "v")], company.alias("company"))
        ),
    )


def _enrich_by_join(parsed: DataFrame, directory: DataFrame, default: str) -> DataFrame:
    """Enrichment for directories too large for one map: explode, join, regroup.

    Frames are regrouped on all their other columns, so nothing is parsed or
    joined twice. Identical copies of a frame fall into one group: their
    elements are gathered as a set of (position, element) pairs, and the
    number of copies (rows per element) is restored afterwards.
    """
    others = [c for c in parsed.columns if c != "trades"]
    exploded = parsed.select(
        *others,
        F.col("trades").isNotNull().alias("_has"),
        F.posexplode_outer("trades").alias("_pos", "_t"),
    )
    names = small_side(
        unique_directory(directory).select(F.col("symbol").alias("_symbol"), F.col("company").alias("_listed"))
    )
    joined = exploded.join(names, exploded["_t"].getField("s") == names["_symbol"], "left")
    element = F.when(F.col("_t").isNull(), F.lit(None).cast(schemas.TRADE)).otherwise(
        F.struct(
            F.col("_t.c").alias("c"),
            F.col("_t.p").alias("p"),
            F.col("_t.s").alias("s"),
            F.col("_t.t").alias("t"),
            F.col("_t.v").alias("v"),
            F.coalesce(F.col("_listed"), F.lit(default)).alias("company"),
        )
    )
    regrouped = joined.groupBy(*others, "_has").agg(
        F.array_sort(F.collect_set(F.when(F.col("_pos").isNotNull(), F.struct(F.col("_pos"), element.alias("e"))))).alias("_els"),
        F.count(F.lit(1)).alias("_rows"),
    )
    copies = (F.col("_rows") / F.greatest(F.size("_els"), F.lit(1))).cast("int")
    rebuilt = regrouped.select(
        *others,
        F.when(F.col("_has"), F.transform("_els", lambda x: x.getField("e"))).alias("trades"),
        F.explode(F.sequence(F.lit(1), copies)).alias("_copy"),
    )
    return rebuilt.select(*parsed.columns)


def enrich_envelopes(parsed: DataFrame, directory: DataFrame, default: str = UNKNOWN) -> DataFrame:
    """Replace `trades` of parsed frames by their enriched copy.

    With a directory of bounded size the directory travels to every task as
    one value and enrichment is a narrow projection; otherwise frames are
    exploded, joined and regrouped.
    """
    if fits(directory, MAX_MAP_ROWS):
        companies = listed_companies(directory, default)(F.col("trades.s"))
        return parsed.withColumn("trades", enrich_trades(F.col("trades"), companies))
    return _enrich_by_join(parsed, directory, default)


def encode_envelope(type_col: Column, trades: Column) -> Column:
    """UTF-8 JSON bytes of an envelope with keys type and data; nulls kept as JSON null."""
    envelope = F.struct(type_col.alias("type"), trades.alias("data"))
    return F.encode(F.to_json(envelope, {"ignoreNullFields": "false"}), "UTF-8")


def decode_envelope(value: Column) -> Column:
    """Envelope struct (type, data) of UTF-8 JSON bytes under the fixed schema."""
    return F.from_json(value.cast("string"), schemas.ENVELOPE, {"allowNonNumericNumbers": "false"})

