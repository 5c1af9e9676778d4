"""Phrase patterns and rewrite rules that convert a natural-language question into semantic tags.

A tag is a token starting with an uppercase letter: ``M:`` for a measure, ``D:`` a dimension, ``F:`` a filter, ``T:``
a top-N limit, ``P:day:month:quarter:year`` or ``P:last_month`` a period, and ``BY`` a group-by keyword with no
dimension after it. Any remaining lowercase tokens were not matched by these rules.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.demographics import AGE_BANDS, OLDEST_BAND
from tillbook.functions.text import format_template

# Patterns match lowercase text without punctuation. Spell words in full, as they also form the spelling vocabulary.
_PEOPLE = "(?:customers|buyers|shoppers|accounts|spenders)"
_AVERAGE = "(?:average|avg|mean)"
_COUNT = "(?:number of|count of|how many)"
_AGE_GROUP = "age (?:groups|group|bands|band|brackets|bracket|ranges|range)"
_REGION = "(?:sales )?(?:regions|region|territories|territory)"
_CATEGORY = "(?:(?:product )?(?:categories|category)|departments|department|product (?:lines|line|types|type))"
_BEST = "(?:top|best|biggest|largest|highest|strongest|leading)"
_WORST = "(?:bottom|worst|smallest|lowest|weakest)"
_MALE = "(?:men|males|male)"
_FEMALE = "(?:women|females|female)"

# Fields: the column, the value (hex-encoded so any text is one token), and the table if only one table has the value.
FILTER_TAG = "F:{}:{}:{}"
# Columns whose filter values come from the data, mapped to the pattern of nouns that refer to them.
NAME_NOUNS = {"product_category": _CATEGORY, "region": _REGION}

# Patterns are matched in order, so earlier entries take precedence.
MEASURE_PATTERNS = {
    "avg_age": f"{_AVERAGE}(?: customer| buyer| shopper)? age(?: of(?: our)? {_PEOPLE})?",
    "avg_price": f"{_AVERAGE}(?: unit| selling)? (?:prices|price)(?: per unit| per item)?",
    "avg_spend": (
        f"{_AVERAGE} (?:spending|spend|revenue|sales|sale|transaction|order|basket|purchase)"
        "(?: amount| value)?(?: per transaction| per sale| per purchase)?"
    ),
    "customers": (
        f"(?:{_COUNT}(?: unique| distinct| different)?|unique|distinct) {_PEOPLE}"
        "|(?:customer|buyer|shopper) (?:counts|count)"
    ),
    "orders": f"(?:{_COUNT} )?(?:distinct |unique )?orders|order (?:counts|count)",
    "units": f"(?:{_COUNT} )?(?:units|items|quantities|quantity)(?: sold)?",
    "transactions": (
        f"(?:{_COUNT} )?(?:transactions|purchases|records)|transaction (?:counts|count)|{_COUNT} sales"
    ),
    "revenue": f"(?!{_REGION})(?:sales|revenue|turnover|takings|spending|spend|spent|money|value)",
}
DIMENSION_PATTERNS = {
    "region": f"{_REGION}|regional",
    "gender": "(?:customer )?(?:genders|gender)",
    "age_group": f"(?:customer )?{_AGE_GROUP}",
    "product_category": _CATEGORY,
    "month": "monthly",
    "year": "yearly",
}
# These match as dimensions only after a group-by keyword such as "by", a top-N limit or "and".
PREFIXED_DIMENSION_PATTERNS = {
    "age_group": "(?:customer )?age",
    "customer_id": f"{_PEOPLE}|customer(?: account)?|buyer|shopper(?: account)?|account",
    "month": "months|month",
    "year": "years|year",
}
NUMBER_WORDS = {
    **{
        "one": 1,
        "two": 2,
        "three": 3,
        "four": 4,
        "five": 5,
        "six": 6,
        "seven": 7,
        "eight": 8,
        "nine": 9,
        "ten": 10,
    },
    **{"twelve": 12, "fifteen": 15, "twenty": 20, "fifty": 50, "hundred": 100},
}
ORDINALS = ("first", "second", "third", "fourth")
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
RANGE_PATTERN = r" P:\S+ (?:to|through|until|till)(?: the)? P:| between(?: the)? P:\S+ and(?: the)? P:"
COMPARISON_PATTERN = r" P:\S+ (?:vs|versus|against|compared with|compared to) P:| compare .* P:\S+ (?:and|with) P:"
OPEN_PERIOD_PATTERN = (
    r" (?:before|after|since|until|till|to|through|between)(?: the)? P:| from P:\S+ on "
)
# If left untagged, these indicate a period that the rules failed to parse.
PERIOD_WORDS = "day days week weeks weekend weekends month months quarter quarters year years".split()
# These introduce conditions that no report supports, regardless of how often they appear in labelled requests.
CONDITION_WORDS = (
    "not except excluding without but or above below under more less than".split()
)
# Pleasantries and connectives that don't affect the meaning of a question.
STOP_WORDS = """
a against all among an and any are asap at based before between board can chance compare compared could did do does
during figures for from get give have hello hi i in is know like list looking may me merci need numbers of on one only
our overall pack please pull quick report review s see send show team tell thank thanks the there through till to total
totals until us versus vs want was we were what which who with would you
""".split()


class RewriteRules:
    """Rewrite rules for questions whose category and region names are already tagged."""

    def __init__(self):
        phrases = {("gender", "Male"): _MALE, ("gender", "Female"): _FEMALE}
        phrases = {key: f"{phrase}(?: {_PEOPLE})?" for key, phrase in phrases.items()}
        for band in (*dict(AGE_BANDS), OLDEST_BAND):
            ages = _normalize_phrase(band)
            phrases["age_group", band] = (
                f"(?:ages|(?:{_PEOPLE} )?aged|{_AGE_GROUP}) {ages}|{ages} {_AGE_GROUP}"
            )
        filter_rules = [
            (phrase, FILTER_TAG.format(column, value.encode().hex(), ""))
            for (column, value), phrase in phrases.items()
        ]
        for column, noun in NAME_NOUNS.items():
            filter_rules.append(
                (
                    rf"(?:(?:for|in|of) (?:the )?{noun} )?(F:{column}:\S+)(?: {noun})?",
                    "$1",
                )
            )
        self._rules = _rules(filter_rules)

    def known_words(self) -> list[str]:
        """Return the sorted vocabulary of the rules and word lists."""
        patterns = " ".join(pattern for pattern, _ in self._rules) + OPEN_PERIOD_PATTERN
        pattern_words = re.findall(r"(?<!\\)\b[^\W\dA-Z_]{2,}", patterns)
        return sorted({*pattern_words, *PERIOD_WORDS, *CONDITION_WORDS, *STOP_WORDS})

    def tagged(self, question: Column) -> Column:
        """Replace known phrases with tags and pad each end with a space. Requires the ``asked_on`` column."""
        text = format_template(" {} ", question)
        for pattern, tag in self._rules:
            replacement = (
                f" {tag}" if isinstance(tag, str) else format_template(" {}", tag)
            )
            text = F.regexp_replace(text, f" (?:{pattern})(?= )", replacement)
        return text


def _normalize_phrase(value: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", value.lower().replace("+", " plus")))


def _rules(filter_rules: Sequence[tuple[str, str]]) -> list[tuple[str, str | Column]]:
    """Return the (pattern, replacement) pairs in the order they are applied."""
    today = F.col("asked_on")
    this = "(?:this|current|present)"
    last = "(?:last|previous|prior)"
    limit = rf"([1-9]\d*|{'|'.join(NUMBER_WORDS)})"
    month_words = "|".join((*MONTH_NAMES, "sept", *(name[:3] for name in MONTH_NAMES)))
    month = rf"(?!may i |may we )(?=(...))(?:{month_words})"
    day = r"(\d\d?)(?:[snrt][tdh])?"
    return [
        (r"(\d{4}) (\d\d) (\d\d)", "P:$3:$2::$1"),
        (
            f"(?:{_MALE} (?:and|vs|versus) {_FEMALE}|{_FEMALE} (?:and|vs|versus) {_MALE})(?: {_PEOPLE})?",
            "D:gender",
        ),
        # Match top-N limits before years: "top 2000" is a limit, but "in 2023 best" refers to a year.
        (f"{_BEST} {limit}(?: {_BEST})?", "T:$1"),
        (f"{_WORST} {limit}", "T:-$1"),
        (rf"(?:the |(?!\d{{4}} )){limit} {_BEST}", "T:$1"),
        (rf"(?:the |(?!\d{{4}} )){limit} {_WORST}", "T:-$1"),
        *filter_rules,
        ("(?:purchasing|buying) (?:patterns|pattern)", "M:transactions M:avg_spend"),
        *((pattern, f"M:{name}") for name, pattern in MEASURE_PATTERNS.items()),
        ("today", F.date_format(today, "'P:'d:M::y")),
        ("yesterday", F.date_format(today - 1, "'P:'d:M::y")),
        (f"{this} (?:calendar )?(month|quarter)", "P:this_$1"),
        (f"{last} (?:calendar )?(month|quarter)", "P:last_$1"),
        (f"{this} (?:calendar )?year", F.year(today)),
        (f"{last} (?:calendar )?year", F.year(today) - 1),
        (f"{day} (?:of )?{month}", "P:$1:$2::"),
        (f"{month}(?: {day})?", "P:$2:$1::"),
        (f"q([1-4])|({'|'.join(ORDINALS)}) quarter", "P:::$1$2:"),
        (r"(P:\S*:) (?:of |in )?(?:the )?((?:19|20)\d\d)", "$1$2"),
        (r"(?:the year )?((?:19|20)\d\d)", "P::::$1"),
        *((pattern, f"D:{name}") for name, pattern in DIMENSION_PATTERNS.items()),
        (
            f"(?:split |broken down |grouped )?by|split on|per|across|(?:for |in )?(?:each|every)|{_BEST}|{_WORST}",
            "BY",
        ),
        *(
            (rf"(BY|T:\S+|and) (?:{pattern})", f"$1 D:{name}")
            for name, pattern in PREFIXED_DIMENSION_PATTERNS.items()
        ),
        (r"BY(?: the| our| total)* ([DM]:\S+)", "$1"),
    ]
