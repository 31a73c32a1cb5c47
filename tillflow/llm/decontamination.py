"""Benchmark decontamination that also detects items with substituted numbers, names and units.

Each text is normalised to a *template*: lowercase tokens, with a typed placeholder (a slot) for
every number, name and unit. Sliding windows over the document and benchmark templates are joined
by hash. A match must be long enough and substitute slot values consistently: "Tom has 3 kg, Tom
sells 1 kg" matches "Ana has 7 lb, Ana sells 2 lb", but scores lower if the second Ana is Bo.

Each text is tokenized twice: as single tokens, and *merged*, with adjacent placeholders of the same
type collapsed into one slot. Merging detects substitutions that change the token count, such as
"25" to "twenty-five" or "Mia" to "Mary Ann".
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    greatest,
    initcap,
    least,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.llm.expressions import coalesce_empty, window_hashes
from tillflow.sources.scratch import materialize

# Spelled-out numbers.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
).split()
# Units of currency, percentage, length, mass, volume, time and speed. Plurals in -s also match.
UNITS = (
    "$ € £ ¥ dollar euro cent yen % percent degree "
    "mm cm m km millimeter centimeter meter kilometer metre kilometre inch inches foot feet ft "
    "yard mile mg g kg gram kilogram ton ounce oz pound lb ml l liter litre gallon cup "
    "second minute min hour hr day week month year mph kph"
).split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+){0,8}|[$€£¥%]"
_NAME_PATTERN = r"^\p{Lu}\p{Ll}"
# Length of the benchmark hash prefixes that are broadcast to prefilter document windows. This caps
# the broadcast at 2**22 values regardless of benchmark size.
_HASH_PREFIX_BITS = 22
# Unrelated tables with the same layout share a template, so a match with substituted values must
# contain at least this many of the item's literal (non-placeholder) tokens.
_MIN_LITERALS = 4
# For items with fewer literals, all must match, and this many literals and names must be unchanged.
_MIN_UNCHANGED_WORDS = 2


def template(tokens: Column) -> Column:
    """Map tokens to ``<number>``, ``<unit>`` or ``<name>`` (if capitalised); lowercase the rest."""
    units = [*UNITS, *(f"{unit}s" for unit in UNITS if len(unit) > 1)]

    def get_case_variants(words: list[str]) -> list[str]:
        return sorted(
            {form for word in words for form in (word, word.title(), word.upper())}
        )

    def normalise_token(token: Column) -> Column:
        return (
            when(token.isin(get_case_variants(units)), "<unit>")
            .when(token.isin(get_case_variants(NUMBER_WORDS)), "<number>")
            .when(token.between("a", "{"), lower(token))
            .when(token.rlike(_NAME_PATTERN), "<name>")
            .when(token.rlike(r"^\p{N}"), "<number>")
            .otherwise(lower(token))
        )

    return transform(tokens, normalise_token)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains the benchmark item.

    Matching windows with the same offset between document and item form an occurrence. It must
    cover ``min_tokens`` of the item's tokens, or all of a shorter item; ``matched_tokens`` is the
    number covered. ``consistency`` is the fraction of slots that use the most frequent substitution
    for their value, with names and units mapped one-to-one. ``reparameterised`` is true if any slot
    value differs from the item's. Matching ignores case and punctuation.

    Windows match by template, regardless of their number of placeholders. An occurrence with almost
    none of the item's wording is treated as a generic table and must match verbatim. Under either
    tokenization, an item shorter than ``window`` only matches a whole document. Null or empty texts
    and rows with a null id never match. Rows that share an id are treated as one document or item.
    Other columns are ignored.
    """
    item_windows = materialize(_build_item_windows(benchmark, window))
    hash_prefixes = item_windows.select(_hash_prefix().alias("announced")).distinct()
    candidates = _build_token_windows(docs, window, "doc_id").join(
        broadcast(hash_prefixes), _hash_prefix() == col("announced"), "left_semi"
    )
    join_key = explode(array_distinct(array("hash", _window_join_key()))).alias("key")
    pairs = candidates.select("doc_id", "merged", "at", "words", join_key).join(
        item_windows, ["key", "merged"]
    )
    required_tokens = least(lit(min_tokens), "item_length")
    best_match = F.max(
        struct("matched_tokens", "consistency", "reparameterised")
    ).alias("best")
    return (
        _aggregate_occurrences(_align_matched_tokens(pairs))
        .filter(
            (col("matched_tokens") >= required_tokens)
            & (col("consistency") >= min_consistency)
        )
        .filter(
            _has_significant_overlap() | (col("verbatim_tokens") >= required_tokens)
        )
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``contaminated``, and the ``item_id``, ``matched_tokens`` and ``reparameterised`` of the
    longest match (null for clean rows). See :func:`find_benchmark_matches` for ``options``.
    """
    match_cols = ("matched_tokens", "item_id", "reparameterised")
    matches = find_benchmark_matches(docs, benchmark, **options)
    longest_matches = matches.groupBy("doc_id").agg(
        F.max(struct(*match_cols)).alias("longest")
    )
    flags = longest_matches.select(
        "doc_id", lit(True).alias("contaminated"), "longest.*"
    )
    flagged_docs = docs.drop("contaminated", *match_cols).join(flags, "doc_id", "left")
    return flagged_docs.fillna({"contaminated": False})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item."""
    contaminated_ids = materialize(
        find_benchmark_matches(docs, benchmark, **options).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build the windows and their join ``key`` for each item in original, lower and title case."""
    # Name detection depends on case: lowercase and uppercase copies appear to have no names, while
    # title-case copies appear to contain only names.
    case_variants = array("text", lower("text"), initcap("text"))
    item_variants = benchmark.select(
        "item_id",
        _count_literals(template(_tokenize())).alias("item_literals"),
        posexplode(case_variants).alias("form", "text"),
    )
    is_title_case = col("form") == 2
    return (
        _build_token_windows(item_variants, window, "item_id", "item_literals", "form")
        .withColumn(
            "key", when(is_title_case, _window_join_key()).otherwise(col("hash"))
        )
        .withColumnsRenamed(
            {"at": "item_at", "words": "item_words", "length": "item_length"}
        )
        .drop("form")
        .distinct()
    )


def _build_token_windows(
    df: DataFrame, window: int, id_col: str, *extra_cols: str
) -> DataFrame:
    """Return each sliding window's ``hash``, position ``at``, ``words`` and template ``shapes``.

    ``merged`` identifies the tokenization, ``starts`` holds the index of each word's first token,
    and ``length`` is the token count of the full text.
    """

    def slice_window(column: str) -> Column:
        return F.slice(column, col("at") + 1, window).alias(column)

    def get_shape(idx: Column) -> Column:
        return get("template", idx)

    def is_word_start(idx: Column) -> Column:
        return ~(
            get_shape(idx).startswith("<")
            & get_shape(idx).eqNullSafe(get_shape(idx - 1))
        )

    def merge_tokens(start: Column, idx: Column) -> Column:
        count = coalesce(get("starts", idx + 1), size("tokens")) - start
        merged_word = array_join(F.slice("tokens", start + 1, count), " ")
        return when(count == 1, get("tokens", start)).otherwise(merged_word)

    def select_by_mode(unmerged: Column, merged: Column) -> Column:
        return when(col("merged"), merged).otherwise(unmerged)

    positions = sequence(lit(0), size("tokens") - 1)
    return (
        df.filter(col(id_col).isNotNull())
        .select(id_col, *extra_cols, _tokenize().alias("tokens"))
        .withColumn("template", template(col("tokens")))
        .withColumn("merged", explode(array(lit(False), lit(True))))
        .withColumn(
            "starts", select_by_mode(positions, F.filter(positions, is_word_start))
        )
        .withColumn(
            "words", select_by_mode(col("tokens"), transform("starts", merge_tokens))
        )
        .withColumn(
            "shapes", select_by_mode(col("template"), transform("starts", get_shape))
        )
        .withColumn("hashes", window_hashes(col("shapes"), window))
        .select("*", posexplode_outer("hashes").alias("at", "hash"))
        .filter(col("hash").isNotNull())
        .select(
            id_col,
            *extra_cols,
            "merged",
            "hash",
            "at",
            *map(slice_window, ("words", "shapes", "starts")),
            size("tokens").alias("length"),
        )
    )


def _hash_prefix() -> Column:
    return shiftrightunsigned("hash", 64 - _HASH_PREFIX_BITS)


def _tokenize() -> Column:
    return regexp_extract_all(coalesce_empty("text"), lit(_TOKEN_PATTERN), 0)


def _count_literals(shapes: Column) -> Column:
    return size(F.filter(shapes, lambda shape: ~shape.startswith("<")))


def _join_lowercase(words_col: str) -> Column:
    return lower(array_join(words_col, " "))


def _window_join_key() -> Column:
    """Key a window by template, plus its words if it is mostly placeholders (e.g. title case)."""
    is_mostly_placeholders = 2 * _count_literals(col("shapes")) < size("shapes")
    return when(
        is_mostly_placeholders, xxhash64("hash", _join_lowercase("words"))
    ).otherwise(col("hash"))


def _align_matched_tokens(pairs: DataFrame) -> DataFrame:
    """Explode each pair of matching windows into one row per item token.

    For slots, ``was`` is the item's value and ``now`` is the document's. If a slot's token count
    differs, tokens that align from either end map to themselves, such as "If" in "If Mia" and
    "If Mary Ann". The remaining tokens are treated as a single substitution.
    """
    aligned = arrays_zip(col("shapes").alias("shape"), "starts", "item_words", "words")
    item_token = col("old")
    token_idx = col("part")
    word_idx = col("step")
    size_diff = size("news") - size("olds")
    min_size = least(size("news"), size("olds"))
    is_unchanged = item_token.eqNullSafe(
        get("news", token_idx)
    ) | item_token.eqNullSafe(get("news", token_idx + size_diff))

    def slices_match(start: Column | int) -> Column:
        return F.slice("olds", start, min_size) == F.slice("news", start, min_size)

    def diff_tokens(left_col: str, right_col: str) -> Column:
        return array_join(array_except(left_col, right_col), " ")

    # A match may begin or end inside a slot, or the slot may extend into the surrounding text.
    is_boundary = ((word_idx == 0) & slices_match(-min_size)) | (
        (word_idx == size("shapes") - 1) & slices_match(1)
    )
    item_value = when((size_diff == 0) | is_unchanged, item_token).otherwise(
        diff_tokens("olds", "news")
    )
    doc_value = when(size_diff == 0, get("news", token_idx)).when(
        is_unchanged, item_token
    )
    is_slot = col("pair.shape").startswith("<")
    return (
        pairs.withColumn(
            "is_verbatim", _join_lowercase("words") == _join_lowercase("item_words")
        )
        .select("*", posexplode(aligned).alias("step", "pair"))
        .withColumn("olds", split(lower("pair.item_words"), " "))
        .withColumn("news", split(lower("pair.words"), " "))
        .select("*", posexplode("olds").alias("part", "old"))
        .filter(is_unchanged | ~is_boundary)
        .select(
            "doc_id",
            "item_id",
            "item_length",
            "item_literals",
            "is_verbatim",
            "merged",
            (col("at") - col("item_at")).alias("shift"),
            (col("pair.starts") + token_idx).alias("position"),
            when(is_slot, col("pair.shape")).alias("shape"),
            when(is_slot, item_value).alias("was"),
            when(is_slot, doc_value.otherwise(diff_tokens("news", "olds"))).alias(
                "now"
            ),
            (is_slot & ~is_boundary & (col("olds") != col("news"))).alias("is_changed"),
        )
    )


def _has_significant_overlap() -> Column:
    """Check that an occurrence shares more with its item than a generic table or name list does."""
    literals = col("literals")
    unchanged = col("kept_words")
    min_unchanged = least(lit(_MIN_UNCHANGED_WORDS), col("item_length") / 2)
    has_full_overlap = (literals >= col("item_literals")) & (
        unchanged >= greatest(min_unchanged, "renamed")
    )
    return (literals >= _MIN_LITERALS) | has_full_overlap


def _aggregate_occurrences(aligned_tokens: DataFrame) -> DataFrame:
    """Compute match length and slot consistency per document, item, tokenization and offset.

    The size of each group is bounded by the item's length.
    """
    occurrence_keys = ["doc_id", "item_id", "item_length", "merged", "shift"]
    slot = F.max(struct("shape", "was", "now")).alias("slot")
    item_literals = F.min("item_literals").alias("item_literals")
    is_changed = F.max("is_changed").alias("is_changed")
    verbatim_count = count_if("is_verbatim").alias("verbatim")
    substitutions = (
        aligned_tokens.repartition("doc_id", "item_id")
        .groupBy(*occurrence_keys, "position")
        .agg(slot, item_literals, is_changed, F.max("is_verbatim").alias("is_verbatim"))
        .groupBy(*occurrence_keys, "slot.shape", "slot.was", "slot.now")
        .agg(F.count("*").alias("uses"), item_literals, is_changed, verbatim_count)
    )

    def is_most_frequent(value_col: str) -> Column:
        window_spec = Window.partitionBy(*occurrence_keys, "shape", value_col)
        return row_number().over(window_spec.orderBy(desc("uses"), "was", "now")) == 1

    def count_tokens_if(condition: Column) -> Column:
        return F.sum(when(condition, col("uses")).otherwise(0))

    is_consistent = is_most_frequent("was") & (
        is_most_frequent("now") | (col("shape") == "<number>")
    )
    slot_count = when(col("shape").isNotNull(), col("uses"))
    consistency = F.sum(when(col("is_consistent"), slot_count)) / F.sum(slot_count)
    is_literal = col("shape").isNull()
    is_name = col("shape") == "<name>"
    is_unchanged = col("was") == col("now")
    return (
        substitutions.withColumn("is_consistent", is_consistent)
        .groupBy(*occurrence_keys)
        .agg(
            item_literals,
            F.sum("uses").alias("matched_tokens"),
            F.sum("verbatim").alias("verbatim_tokens"),
            count_tokens_if(is_literal).alias("literals"),
            count_tokens_if(is_literal | (is_name & is_unchanged)).alias("kept_words"),
            count_tokens_if(is_name & ~is_unchanged).alias("renamed"),
            coalesce(consistency, lit(1.0)).alias("consistency"),
            F.max("is_changed").alias("reparameterised"),
        )
    )
