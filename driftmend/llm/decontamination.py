"""Detect benchmark contamination, including copies with substituted numbers, names and units.

Texts are tokenized, ignoring case and punctuation. A *template* replaces every number, unit and
name with a typed placeholder (a *slot*), so "Ana ran 5 km" and "Bo ran 12 miles" share a template.
Token and template windows are hash-joined with the benchmark's windows. Template matches must also
be consistent: where the item repeats a value, the document must repeat its replacement.

Only built-in Spark SQL functions are used; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftmend.llm.corpus import ROW_KEY, evaluate_once, row_key_columns, text_or_empty
from driftmend.operators.joins import join_by_size
from driftmend.runtime import checkpoint

# Kana and Han characters, which are written without spaces.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
# The Arabic-Indic zero has the lowest code point of any non-ASCII digit.
_FIRST_NON_ASCII_DIGIT = "\u0660"
# Matches a word, a number with its separators, or a single symbol or CJK character.
TOKEN_PATTERN = "|".join(
    [
        r"[\p{L}\p{M}&&[^" + _CJK_RANGES + "]]++",
        r"\p{Nd}++(?:[.,]\p{Nd}++){0,8}",
        r"[\p{Sc}%°" + _CJK_RANGES + "]",
    ]
)
NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
# English words for numbers, and common units of length, mass, volume, time, speed and money.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph % percent ° degree degrees $ € £ ¥ cent cents dollar dollars euro euros yen
""".split()

SEGMENT_TOKENS = 1024
# Maximum 64-bit cells per Bloom filter: 16 MB including cell indices, for any benchmark size.
BLOOM_FILTER_CELLS = 1 << 20
BLOOM_FILTER_BITS = 4


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and vocabularies for leak detection.

    Matching windows of ``window`` tokens are merged into a passage across gaps of up to ``max_gap``
    tokens. A passage is a leak if it spans ``min_passage`` tokens or a whole item. Items shorter
    than a window are matched in full, except those with fewer than ``min_literals`` tokens, which
    are too generic to attribute. A template likewise needs ``min_literals`` non-placeholder tokens,
    however far apart: a window with fewer is extended until it contains enough.
    """

    window: int = 8
    min_passage: int = 13
    max_gap: int = 4
    min_literals: int = 4
    number_words: Sequence[str] = tuple(NUMBER_WORDS)
    unit_words: Sequence[str] = tuple(UNIT_WORDS)


def find_leaked_passages(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per leak: row key, ``item_id``, ``first_token``, ``n_tokens``, ``verbatim``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window shared by several items is
    checked once per distinct pattern of repeated values, and matches if it is consistent with any
    of them. Items with the same pattern collapse into one benchmark row, attributed to the shortest
    item with ties broken by lowest id. A leak is attributed to the item with the most matches among
    its rarest windows. ``verbatim`` is false if a value was replaced.

    Texts are never truncated. Null and empty texts and items match nothing, ids may be null,
    duplicate rows are reported once, and the result is empty if either input is empty.
    """
    index = checkpoint(_build_benchmark_windows(benchmark, config))
    lengths = [row.length for row in index.select("length").distinct().collect()]
    windows = _find_candidate_windows(
        documents, index, lengths or [config.window], config
    )
    matches = join_by_size(
        checkpoint(windows), index.drop("anchor"), ["window", "length"]
    )
    return _merge_into_passages(_filter_consistent_matches(matches), config)


def build_contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and leak counts for each input row."""
    summary = leaks.groupBy(*ROW_KEY).agg(
        F.count("*").alias("n_passages"),
        F.count_if(~F.col("verbatim")).alias("n_reparameterised"),
        F.sum("n_tokens").alias("n_leaked_tokens"),
    )
    count_cols = summary.columns[len(ROW_KEY) :]
    joined = join_by_size(
        documents.select(*row_key_columns()), checkpoint(summary), ROW_KEY, "left"
    )
    contaminated = F.isnotnull("n_passages").alias("contaminated")
    return joined.select("doc_id", contaminated, *count_cols).fillna(0, count_cols)


def _tokenize() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(TOKEN_PATTERN), 0)


def _build_template(tokens: Column, words: Column, config: MatchConfig) -> Column:
    """Replace numbers, units and names in ``words`` with placeholders.

    A name is a token that starts with an uppercase letter followed by a lowercase letter.
    """

    def normalize_token(token: Column, word: Column) -> Column:
        is_numeral = (word >= "0") & (word < ":")
        is_numeral |= (word >= _FIRST_NON_ASCII_DIGIT) & word.rlike(r"^\p{Nd}")
        return (
            F.when(is_numeral | word.isin(*config.number_words), NUMBER)
            .when(word.isin(*config.unit_words), UNIT)
            .when((token != word) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
            .otherwise(word)
        )

    return F.zip_with(tokens, words, normalize_token)


def _read(df: DataFrame, config: MatchConfig) -> DataFrame:
    """Replace the ``tokens`` column with lowercase ``words`` and their ``template``."""
    df = df.withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
    template = _build_template(F.col("tokens"), F.col("words"), config)
    return df.withColumn("template", template).drop("tokens")


def _add_slot_repeats(items: DataFrame) -> DataFrame:
    """Add a ``repeats`` array describing where each slot's value recurs within the item.

    Each entry holds the offset to the first occurrence (``back``) and a hash of the offsets of all
    occurrences (``spacing``). Entries are null for literals and for values that occur only once.
    """
    item_key = ["item_id", "item_hash"]
    token_window = Window.partitionBy(*item_key, "token")
    is_repeated = _is_slot(F.col("token.template")) & (
        F.count("*").over(token_window) > 1
    )
    spacing = F.bit_xor(F.xxhash64("back")).over(token_window).alias("spacing")
    return (
        items.withColumn("item_hash", F.xxhash64("words", "template"))
        .repartition(*item_key)
        .distinct()
        .select(
            *item_key,
            F.posexplode(F.arrays_zip("words", "template")).alias("place", "token"),
        )
        .withColumn("back", F.col("place") - F.min("place").over(token_window))
        .withColumn("repeats", F.when(is_repeated, F.struct("back", spacing)))
        .groupBy(*item_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token.*", "repeats"))).alias(
                "tokens"
            )
        )
        .select("item_id", "tokens.words", "tokens.template", "tokens.repeats")
    )


def _is_slot(token: Column) -> Column:
    return token.isin(NUMBER, UNIT, NAME)


def _hash_window_prefix(tokens: Column, start: Column, n_tokens: int) -> Column:
    """Hash a window's first ``n_tokens`` tokens, giving a key independent of window length."""
    return F.xxhash64(*[F.get(tokens, start + n) for n in range(n_tokens)])


def _compute_window_spans(tokens: Column, config: MatchConfig) -> Column:
    """Return the ``start`` and ``end`` offsets of each window in an item.

    A window with too few literals is extended until it has enough, once forwards and once
    backwards. Any range of the item with enough literals is thus fully covered by windows within it.
    """
    n_tokens = F.size(tokens)
    length = F.least(n_tokens, F.lit(config.window))
    min_literals = config.min_literals

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def build_spans(positions: Column) -> Column:
        def build_spans_for_literal(n: Column) -> Column:
            """Return windows whose first or last ``min_literals`` literals start at the ``n``-th."""
            start = positions[n]
            end = positions[n + min_literals - 1] + 1
            starts = F.sequence(positions[n - 1] + 1, start)
            ends = F.filter(
                F.sequence(end, positions[n + min_literals]),
                lambda pos: pos > start + length,
            )
            return F.concat(
                F.transform(
                    starts, lambda pos: make_span(pos, F.greatest(pos + length, end))
                ),
                F.transform(ends, lambda pos: make_span(start, pos)),
            )

        count = F.size(positions)
        indices = F.filter(
            F.sequence(F.lit(1), count), lambda n: n + min_literals < count
        )
        return F.filter(
            F.flatten(F.transform(indices, build_spans_for_literal)),
            lambda span: span["end"] <= n_tokens,
        )

    if not min_literals:
        starts = F.sequence(F.lit(0), n_tokens - length)
        return F.transform(starts, lambda pos: make_span(pos, pos + length))
    literal_positions = F.array_compact(
        F.transform(tokens, lambda token, pos: F.when(~_is_slot(token), pos))
    )
    return evaluate_once(
        F.concat(F.array(F.lit(-1)), literal_positions, F.array(n_tokens)), build_spans
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the hashes, source item and words for each distinct window and ``repeats`` pattern.

    Each item is indexed in three variants: verbatim, as a template, and as a template without name
    placeholders, which matches all-lowercase and all-uppercase copies.
    """
    items = _add_slot_repeats(
        _read(benchmark.select("item_id", _tokenize().alias("tokens")), config)
    )
    uncased_template = _build_template(F.col("words"), F.col("words"), config)
    variants = F.array("words", "template", uncased_template)
    slot_repeats = F.zip_with(
        "reading", "repeats", lambda token, repeat: F.when(_is_slot(token), repeat)
    )
    slice_args = F.col("start") + 1, F.col("end") - F.col("start")
    source_item = F.struct("item_tokens", "item_id", "item_words")
    return (
        items.withColumn("reading", F.explode(F.array_distinct(variants)))
        .withColumns(
            {
                "repeats": slot_repeats,
                "spans": _compute_window_spans(F.col("reading"), config),
            }
        )
        .select("*", F.inline("spans"))
        .select(
            "item_id",
            F.size("words").alias("item_tokens"),
            F.slice("reading", *slice_args).alias("read"),
            F.slice("words", *slice_args).alias("item_words"),
            F.slice("repeats", *slice_args).alias("repeats"),
        )
        .groupBy("read", "repeats")
        .agg(
            F.min(source_item).alias("origin"),
            F.count_distinct("item_id").alias("n_items"),
        )
        .select(
            F.xxhash64("read").alias("window"),
            F.size("read").alias("length"),
            F.col("read").alias("anchor"),
            "repeats",
            "n_items",
            "origin.*",
        )
    )


def _find_candidate_windows(
    documents: DataFrame, index: DataFrame, lengths: Sequence[int], config: MatchConfig
) -> DataFrame:
    """Return the document windows that pass Bloom filters built from the benchmark's windows.

    The filters are bounded in size and have no false negatives. They avoid shuffling all corpus
    windows (many times the size of the corpus), even if the benchmark is too large to broadcast.
    The first checks a window's prefix; the second checks its length and last token before slicing.
    """
    min_length = min(lengths)
    max_length = max(lengths)

    def build_bloom_columns(key_hash: Column) -> dict[str, Column]:
        # Shifts use only the lowest six bits of the shift distance.
        bit_positions = [
            F.shiftrightunsigned(key_hash, 64 - 6 * n)
            for n in range(1, BLOOM_FILTER_BITS + 1)
        ]
        bits = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ]
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return {"cell": key_hash.bitwiseAND(BLOOM_FILTER_CELLS - 1), "bits": mask}

    def split_into_segments(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(tokens), F.lit(SEGMENT_TOKENS))
        return F.transform(
            starts,
            lambda pos: F.slice(tokens, pos + 1, SEGMENT_TOKENS + max_length - 1),
        )

    def apply_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
        bloom_entries = benchmark_keys.withColumns(build_bloom_columns(key_hash))
        bloom_filter = bloom_entries.groupBy("cell").agg(
            F.bit_or("bits").alias("marked")
        )
        return (
            df.withColumns(build_bloom_columns(key_hash))
            .join(F.broadcast(bloom_filter), "cell")
            .filter(F.col("marked").bitwiseAND(F.col("bits")) == F.col("bits"))
            .drop("cell", "bits", "marked")
        )

    fingerprint = F.xxhash64("anchor", "length", "last")
    benchmark_keys = index.select(
        _hash_window_prefix(F.col("anchor"), F.lit(0), min_length).alias("anchor"),
        "length",
        F.element_at("anchor", -1).alias("last"),
    ).withColumn("outline", fingerprint)

    # Split texts into overlapping segments to bound the row size for long documents.
    texts = documents.select(*row_key_columns(), "text")
    segments = texts.select(
        *ROW_KEY,
        F.posexplode(evaluate_once(_tokenize(), split_into_segments)).alias(
            "n", "tokens"
        ),
    )
    last_start = F.least(F.size("words") - min_length, F.lit(SEGMENT_TOKENS - 1))
    variant = F.when(F.col("as_template"), F.col("template")).otherwise(F.col("words"))
    start, length = F.col("start"), F.col("length")
    return (
        _read(segments, config)
        .withColumn("as_template", F.explode(F.lit([False, True])))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), last_start)))
        )
        .withColumn("anchor", _hash_window_prefix(variant, start, min_length))
        .transform(apply_bloom_filter, F.col("anchor"))
        .withColumn("length", F.explode(F.lit(list(lengths))))
        .filter(start + length <= F.size("words"))
        .withColumn("last", F.get(variant, start + length - 1))
        .withColumn("outline", fingerprint)
        .transform(apply_bloom_filter, F.col("outline"))
        .select(
            *ROW_KEY,
            (F.col("n") * SEGMENT_TOKENS + start).alias("start"),
            "length",
            F.xxhash64(F.slice(variant, start + 1, length)).alias("window"),
            F.slice("words", start + 1, length).alias("words"),
        )
    )


def _filter_consistent_matches(matches: DataFrame) -> DataFrame:
    """Keep verbatim matches and those whose values are substituted consistently across the copy.

    A value is identified by the document positions where it must recur, so windows from the same
    copy are compared even if they are attributed to different items.
    """
    positions = F.sequence("start", F.col("start") + F.col("length") - 1).alias("place")
    tokens = F.arrays_zip(positions, "repeats", "item_words", "words")
    slots = F.filter(tokens, lambda token: token["repeats"].isNotNull())
    item_value = F.col("slot.item_words")
    doc_value = F.col("slot.words")
    first_position = F.col("slot.place") - F.col("slot.repeats.back")
    slot_window = Window.partitionBy(*ROW_KEY, first_position, "slot.repeats.spacing")
    is_inconsistent = (item_value != doc_value) & (
        F.min(doc_value).over(slot_window) != F.max(doc_value).over(slot_window)
    )
    source_cols = ["pattern", "item_id", "item_tokens", "n_items"]
    match_key = [*ROW_KEY, "start", "length", *source_cols, "verbatim"]
    return (
        matches.withColumn("verbatim", F.col("item_words") == F.col("words"))
        .withColumn("pattern", F.xxhash64("window", F.col("repeats").cast("string")))
        .select(*match_key, F.explode_outer(slots).alias("slot"))
        .repartition(*ROW_KEY)
        .withColumn("contradicted", is_inconsistent)
        .groupBy(*match_key)
        .agg(F.count_if("contradicted").alias("n_contradicted"))
        .filter("n_contradicted = 0")
    )


def _merge_into_passages(matches: DataFrame, config: MatchConfig) -> DataFrame:
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    end = F.col("start") + F.col("length")
    prev_max_end = F.max(end).over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    starts_passage = F.coalesce(
        F.col("start") > prev_max_end + config.max_gap, F.lit(True)
    )
    item_window = Window.partitionBy(*ROW_KEY, "first_token", "item_id", "n_items")
    is_superseded = F.col("verbatim_here") & ~F.col("verbatim")
    attribution_order = F.struct(
        is_superseded, "n_items", -F.col("n_windows"), "item_id"
    )

    def count_newly_covered(condition: Column) -> Column:
        preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
        covered_end = F.greatest(
            "start", F.max(F.when(condition, end)).over(preceding_rows)
        )
        return F.when(condition & (end > covered_end), end - covered_end).otherwise(0)

    # An extended window may contain a replaced value beyond the verbatim window at the same start.
    n_replaced = count_newly_covered(F.lit(True)) - count_newly_covered(
        F.col("verbatim")
    )
    return (
        matches.withColumn("opening", F.when(starts_passage, F.col("start")))
        .withColumn("first_token", F.max("opening").over(doc_window))
        .withColumn(
            "verbatim_here", F.max("verbatim").over(doc_window.rangeBetween(0, 0))
        )
        .withColumn("n_replaced", n_replaced)
        .withColumn("n_windows", F.count("*").over(item_window))
        .groupBy(*ROW_KEY, "first_token")
        .agg(
            F.min_by("item_id", attribution_order).alias("item_id"),
            F.min("item_tokens").alias("item_tokens"),
            (F.max(end) - F.col("first_token")).alias("n_tokens"),
            (F.bool_and("verbatim_here") & (F.sum("n_replaced") == 0)).alias(
                "verbatim"
            ),
        )
        .filter(F.col("n_tokens") >= F.least("item_tokens", F.lit(config.min_passage)))
        .select(*ROW_KEY, "item_id", "first_token", "n_tokens", "verbatim")
    )
