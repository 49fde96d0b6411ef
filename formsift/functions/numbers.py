"""Extract numeric quantities from free text.

Several rules here give surprising results: "gluten" matches "ten", and "3-5" has a range of 5.
They define the features that saved models were trained on, so changing one requires retraining.

Most functions reference their argument more than once. Pass a plain column, and alias each
intermediate result in its own projection, as ``formsift.operators.parsing`` does.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from formsift.functions.keywords import has_keyword
from formsift.functions.literals import nested_literal
from formsift.functions.text import SPACE

# Month abbreviations used in spreadsheet date formatting.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Number words for 2 to 20, and for multiples of ten from 30 to 100.
SMALL_NUMBER_WORDS = (
    "two three four five six seven eight nine ten "
    "eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"
).split()
TENS_WORDS = "thirty forty fifty sixty seventy eighty ninety hundred".split()

# Numeric values for vague quantifiers in prices, in order of precedence.
VAGUE_AMOUNTS = {"couple": 2.0, "few": 3.0, "several": 4.0}

# Sentinel used as the typical value when an answer contains no number.
NO_NUMBER = -1.0

_INTEGER = rf"{SPACE}*+(?:0(?=[0-9]))*+([0-9]++){SPACE}*+"
_DATE_RANGE = rf"\A{_INTEGER}-(?:{_INTEGER}|({'|'.join(MONTHS)}))\z"
_PLAIN_NUMBER = (
    r"\A\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse text consisting of one decimal number, such as ``-3``, ``.5`` or ``1e2``. Return null otherwise."""
    return finite_or_null(F.regexp_extract(text, _PLAIN_NUMBER, 1).try_cast("double"))


def is_numeric(field: StructField) -> bool:
    """Return whether the field has a numeric or boolean type. Any other type is treated as text."""
    return isinstance(field.dataType, (NumericType, BooleanType))


def field_to_column(field: StructField) -> Column:
    """Return the column for a field, quoting its name to allow special characters."""
    return F.col("`" + field.name.replace("`", "``") + "`")


def field_to_double(field: StructField) -> Column:
    """Convert a field of any type to a double column, using ``parse_number`` for text."""
    return (
        field_to_column(field).cast("double")
        if is_numeric(field)
        else parse_number(field_to_column(field).cast("string"))
    )


def repair_date_range(text: Column) -> Column:
    """Restore a range that was auto-formatted as a day and month: ``5-Mar`` becomes ``3-5``.

    Numeric months are handled the same way, so ``3-5`` becomes ``5-3``. Other text is unchanged.
    """
    day, month_number, month_name = (
        F.regexp_extract(text, _DATE_RANGE, group) for group in (1, 2, 3)
    )
    month_map = nested_literal(
        {name: str(number) for number, name in enumerate(MONTHS, 1)},
        "map<string,string>",
    )
    month = F.coalesce(F.try_element_at(month_map, month_name), month_number)
    return F.when(
        text.contains("-") & text.rlike(_DATE_RANGE), F.concat_ws("-", month, day)
    ).otherwise(text)


def _number_word_rules() -> list[dict]:
    """Return the word-to-digit replacement rules in the order they are applied.

    A rule applies if the text contains its ``cue``, unless the first occurrence of ``word`` is the start of ``longer``.
    """
    small_number_rules = [
        {
            "cue": word,
            "word": word,
            "digits": str(value),
            "longer": f"{word}t" if value <= 10 else None,
        }
        for value, word in enumerate(SMALL_NUMBER_WORDS, 2)
    ]
    tens_rules = [
        {"cue": cue, "word": word, "digits": str(value), "longer": None}
        for cue, word, value in zip(TENS_WORDS, SMALL_NUMBER_WORDS, range(30, 101, 10))
    ]
    return small_number_rules + tens_rules


def words_to_digits(text: Column) -> Column:
    """Replace the words two to twenty in lowercase text with digits, even inside other words.

    A word up to ten is skipped if its first occurrence is followed by ``t``, which leaves ``fourteen``
    intact for its own rule. Words from thirty up are not replaced; their value only replaces a remaining
    small number word. The rules are applied with ``aggregate`` to keep the query plan small.
    """

    def apply_rule(acc: Column, rule: Column) -> Column:
        starts_longer_word = F.position(rule["word"], acc).eqNullSafe(
            F.position(rule["longer"], acc)
        )
        should_replace = acc.contains(rule["cue"]) & ~starts_longer_word
        return F.when(
            should_replace, F.replace(acc, rule["word"], rule["digits"])
        ).otherwise(acc)

    rules = nested_literal(
        _number_word_rules(),
        "array<struct<cue:string,word:string,digits:string,longer:string>>",
    )
    return F.when(
        has_keyword(text, SMALL_NUMBER_WORDS), F.aggregate(rules, text, apply_rule)
    ).otherwise(text)


def _has_digits(text: Column) -> Column:
    return text.rlike("[0-9]")


def _is_list(text: Column) -> Column:
    return _list_items(text) > 2


def _list_items(text: Column) -> Column:
    return F.regexp_count(text, F.lit(",")) + 1


def _vague_amount(text: Column) -> Column:
    return F.coalesce(
        *[F.when(text.contains(word), amount) for word, amount in VAGUE_AMOUNTS.items()]
    )


def _numbers(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<double>")


def extract_counts(text: Column) -> Column:
    """Extract counts from digit sequences, falling back to the comma-separated item count, then the word count.

    If the text contains ``total``, only the largest count is kept. Null input returns null.
    """
    numbers = _numbers(text, "[0-9]+")
    explicit_counts = F.when(
        text.contains("total"), F.array(F.array_max(numbers))
    ).otherwise(numbers)
    fallback_count = F.when(_is_list(text), _list_items(text)).otherwise(
        F.regexp_count(text, F.lit(f"[^{SPACE}]+"))
    )
    return F.when(_has_digits(text), explicit_counts).when(
        text.isNotNull(), F.array(fallback_count.cast("double"))
    )


def classify_count_text(text: Column) -> Column:
    """Return which ``extract_counts`` rule applies: missing, digits, commas or words."""
    return (
        F.when(text.isNull(), "missing")
        .when(_has_digits(text), "digits")
        .when(_is_list(text), "commas")
    ).otherwise("words")


def extract_prices(text: Column, vague: bool = True) -> Column:
    """Extract unsigned decimals, falling back to the value of a vague quantifier if ``vague`` is set.

    Signs, currencies and thousands separators are not interpreted. Null input returns ``[0]``.
    """
    prices = F.when(text.isNull(), F.array(F.lit(0.0)))
    if vague:
        amount = _vague_amount(text)
        prices = prices.when(amount.isNotNull() & ~_has_digits(text), F.array(amount))
    return prices.otherwise(_numbers(text, r"[0-9]+(?:\.[0-9]+)?"))


def classify_price_text(text: Column) -> Column:
    """Return which ``extract_prices`` rule applies: missing, digits, vague or no_number."""
    return (
        F.when(text.isNull(), "missing")
        .when(_has_digits(text), "digits")
        .when(_vague_amount(text).isNotNull(), "vague")
        .otherwise("no_number")
    )


def _two_largest(numbers: Column) -> tuple[Column, Column]:
    return F.array_max(numbers), F.sort_array(numbers, asc=False)[1]


def top_two_mean(numbers: Column) -> Column:
    """Return the typical value: the mean of the two largest numbers, the only number, or -1 for an empty array."""
    size = F.array_size(numbers)
    largest, second_largest = _two_largest(numbers)
    return (
        F.when(size == 0, NO_NUMBER)
        .when(size == 1, largest)
        .when(size > 1, (largest + second_largest) / 2)
    )


def top_two_range(numbers: Column) -> Column:
    """Return the difference of the two largest numbers (0 if fewer than two), or the first of a descending pair."""
    size = F.array_size(numbers)
    largest, second_largest = _two_largest(numbers)
    is_descending_pair = (size == 2) & (F.get(numbers, 0) > F.get(numbers, 1))
    return (
        F.when(size < 2, 0.0)
        .when(is_descending_pair, largest)
        .when(size > 1, largest - second_largest)
    )
