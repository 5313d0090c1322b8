"""Finding benchmark items in documents, also with other numbers, names or units, in built-in functions only.

Both sides are reduced to templates, in which numbers, names and units are typed placeholders, or slots. Windows of the
templates are joined by hash, and the windows that match at one shift make up an alignment of item and document. Its
slots must be consistent: where the item repeats a value the document repeats one too, and two names stay two.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.llm.frames import (
    ROW_KEY,
    join_by_row_key,
    keyed_rows,
    row_key_columns,
    unpack_rows,
    working_steps,
)
from reshelve.operators.joins import lookup_join
from reshelve.operators.tuning import repartition_small_input
from reshelve.storage.scratch import materialize

# A token is a number, a word or a sign for a unit. Everything else, such as punctuation, only separates tokens.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,6}+|[%$€£¥°]"
# Spelled-out numbers, and units in the singular; a final s is added by rule.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNIT_WORDS = """second minute hour day week month year millimeter millimetre centimeter centimetre meter metre kilometer
    kilometre yard mile acre gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    cent dollar euro degree""".split()
# Units with no regular plural, abbreviations and signs.
OTHER_UNITS = "inch inches foot feet percent yen mm cm km mg kg ml lb lbs oz mph % $ € £ ¥ °".split()

NUMBER, NAME, UNIT = PLACEHOLDERS = (1, 2, 3)
# With fewer words than this between its slots, a template fits any list or table.
MIN_FIXED_WORDS = 2
# A window of the benchmark has a fixed size of about 250 bytes. More than this many are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 500_000


@dataclass(frozen=True)
class ContaminationRules:
    """A leak shares ``min_tokens`` tokens with an item, or all of a shorter one, in windows of ``window`` tokens.

    Unless that many are copied word for word, at most ``max_conflict_share`` of the slots may be inconsistent. Items
    with fewer than ``min_item_tokens`` tokens, such as "True", cannot be told from ordinary text and are not searched.

    Where over half of a window is slots, other values are found in ``min_tokens`` tokens in a row, or in all of a
    shorter item. If fewer than ``MIN_FIXED_WORDS`` of those are not slots, as in a bare list, the values must be equal.
    """

    window: int = 8
    min_tokens: int = 13
    max_conflict_share: float = 0.2
    min_item_tokens: int = 4


def _case_variants(words: list[str]) -> list[str]:
    return sorted(
        {
            spelling
            for word in words
            for spelling in (word, word.capitalize(), word.upper())
        }
    )


def _template_token(token: Column) -> Column:
    """A placeholder, or a word's hash with capitals folded. Even a sentence's first word may be a name."""
    numbers = _case_variants(NUMBER_WORDS)
    units = _case_variants(
        [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS), *OTHER_UNITS]
    )
    return (
        F.when(
            token.isin(*numbers, *units),
            F.when(token.isin(*numbers), NUMBER).otherwise(UNIT),
        )
        .when(token.between("a", "{"), F.xxhash64(token))
        .when(token.between("0", ":"), NUMBER)
        .when(token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
        .otherwise(F.xxhash64(F.lower(token)))
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(
        F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(TOKEN_PATTERN), 0
    )
    tokenized = texts.withColumn("tokens", tokens).drop("text")
    return tokenized.withColumn("template", F.transform("tokens", _template_token))


def _build_windows(templates: DataFrame, rules: ContaminationRules) -> DataFrame:
    """A row for each place ``at`` which ``width`` tokens start, with those ``tokens`` and the ``window``'s hash.

    A window that is mostly slots would match any table or list, so it is hashed with its values. Copies with other
    values are found by the ``wide`` windows, which exist only where slots are many and are hashed by their template.
    """
    at, width = F.col("at"), F.col("width")
    last = F.size("tokens") - width
    placed = templates.withColumn(
        "at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )
    template = F.slice("template", at + 1, width)
    tokens = F.slice("tokens", at + 1, width)
    fixed = F.size(reduce(F.array_remove, PLACEHOLDERS, template))
    wide = F.col("wide")
    most_fixed = width - F.floor(F.least(width, F.lit(rules.window)) / 2) - 1
    needed = placed.filter(~wide | ((fixed <= most_fixed) & (fixed >= MIN_FIXED_WORDS)))
    by_value = F.xxhash64(F.lower(F.array_join(tokens, " ")))
    window = F.when(~wide & (fixed <= most_fixed), by_value).otherwise(
        F.xxhash64(template)
    )
    return needed.withColumns(
        {"window": window, "template": template, "tokens": tokens}
    )


def _hash_tokens(tokens: str) -> Column:
    return F.transform(tokens, lambda token: F.xxhash64(F.lower(token)))


def _benchmark_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """A copy in all capitals or all small letters shows no names, so each item is also indexed in such a form."""
    text = F.col("text").cast("string")
    forms = F.array_distinct(F.array(text, F.lower(text), F.lower(F.upper(text))))
    spelled = benchmark.select("item_id", F.explode(forms).alias("text")).distinct()
    items = _build_templates(spelled.withColumn("form", F.xxhash64("text")))
    size = F.size("tokens")
    items = items.filter(size >= rules.min_item_tokens)
    width = F.least(
        size,
        F.when(F.col("wide"), max(rules.window, rules.min_tokens)).otherwise(
            rules.window
        ),
    )
    items = items.withColumn("wide", F.explode(F.lit([False, True]))).withColumns(
        {"item_tokens": size, "width": width}
    )
    return _build_windows(items, rules).select(
        "window",
        "wide",
        "item_id",
        "form",
        "item_tokens",
        F.col("at").alias("item_at"),
        F.col("template").alias("kinds"),
        _hash_tokens("tokens").alias("item_values"),
    )


def _align_to_benchmark(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """For each document, item and shift, the item's matched tokens. Their number is bounded by the item's length."""
    items = materialize(_benchmark_windows(benchmark, rules))
    counts = sorted(items.groupBy(F.size("kinds"), "wide").count().collect())
    shapes = F.array(
        *(F.struct(F.lit(width), F.lit(wide)) for width, wide, _ in counts)
    )
    templates = _build_templates(
        repartition_small_input(docs).select(*row_key_columns(), "text")
    )
    windows = _build_windows(
        templates.select(
            "*", F.inline(shapes.cast("array<struct<width:int,wide:boolean>>"))
        ),
        rules,
    )
    windows = windows.select(*ROW_KEY, "window", "at", "tokens")
    if sum(row["count"] for row in counts) <= MAX_BROADCAST_WINDOWS:
        hits = windows.join(F.broadcast(items), "window")
    else:
        hits = lookup_join(
            windows, items, "window", "inner", spread_by="id_key", stored=True
        )

    places = F.sequence("item_at", F.col("item_at") + F.size("kinds") - 1)
    columns = {
        "place": places,
        "kind": F.col("kinds"),
        "original": F.col("item_values"),
        "found": _hash_tokens("tokens"),
    }
    cells = F.arrays_zip(*(values.alias(name) for name, values in columns.items()))
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    copied = F.when(columns["found"] == columns["original"], places)
    return hits.groupBy(*ROW_KEY, "item_id", "form", "item_tokens", shift).agg(
        F.array_distinct(F.flatten(F.collect_set(cells))).alias("cells"),
        F.array_distinct(F.flatten(F.collect_set(copied))).alias("copied"),
    )


def _count_slot_conflicts(slots: Column) -> Column:
    """How many values too many the slots have for each original to become one value, and no two names the same."""
    names = F.filter(slots, lambda slot: slot["kind"] == NAME)

    def surplus(cells: Column, side: str) -> Column:
        pairs = F.array_distinct(
            F.transform(cells, lambda cell: F.array(cell["original"], cell["found"]))
        )
        return F.size(pairs) - F.size(F.array_distinct(cells[side]))

    return surplus(slots, "original") + surplus(names, "found")


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """A written table with one row for the key of each contaminated document."""
    needed = F.least("item_tokens", F.lit(rules.min_tokens))
    slots = F.filter("cells", lambda cell: cell["kind"].isin(*PLACEHOLDERS))
    consistent = _count_slot_conflicts(
        F.col("slots")
    ) <= rules.max_conflict_share * F.size("slots")
    with working_steps(docs.sparkSession) as keep:
        aligned = (
            _align_to_benchmark(docs, benchmark, rules)
            .filter(F.size("cells") >= needed)
            .withColumn("slots", slots)
        )
        leaks = aligned.filter((F.size("copied") >= needed) | consistent).groupBy(
            *ROW_KEY
        )
        return keep(
            leaks.agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.max(F.size("cells") / F.col("item_tokens")).alias("coverage"),
                F.bool_or(F.col("slots.original") != F.col("slots.found")).alias(
                    "reparameterised"
                ),
            )
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add whether each whole ``text`` is ``contaminated`` by an item (``item_id``, ``text``) of the benchmark.

    ``item_ids`` lists those items, ``coverage`` is the largest share of one that was found, and ``reparameterised``
    says that one was found with other values in its slots.

    Null and empty texts are clean, and such items match nothing. An item without an id contaminates but is not listed,
    and a repeated item counts once. Each row gives one row, judged by its own text, also if it is repeated or its id is
    null or shared. Either table may be empty. Columns named like the added ones are replaced.
    """
    leaks = _find_contaminated(docs, benchmark, rules)
    return unpack_rows(
        join_by_row_key(keyed_rows(docs), leaks),
        contaminated=F.col("coverage").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        coverage=F.coalesce("coverage", F.lit(0.0)),
        reparameterised=F.coalesce("reparameterised", F.lit(False)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """The rows that ``flag_contamination`` finds clean, with their columns untouched."""
    leaks = _find_contaminated(docs, benchmark, rules).select(*ROW_KEY)
    return join_by_row_key(keyed_rows(docs), leaks, "left_anti").select("row.*")
