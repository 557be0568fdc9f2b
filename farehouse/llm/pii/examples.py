"""Synthetic labelled snippets for training the PII detector when no annotated text is available.

All values are generated from templates: ``#`` is a random digit, ``~`` a lowercase letter, ``^`` an
uppercase letter or digit, ``%`` a hexadecimal digit, ``*`` any letter or digit, and ``??`` two
digits chosen to make the checksum valid.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    format_string,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    split,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from farehouse.llm.columns import let, make_struct
from farehouse.llm.pii.kinds import NON_PII_CUES, ENTITY_TYPES

# Formats labelled as PII unless preceded by a non-PII cue word.
PII_TEMPLATES = {
    "email": (
        "~~~~~.~~~~~~@~~~~~.com",
        "~~é~~.##@~~~~#.~~~~~~~.org",
        "~~~@~~~~~~.de",
        "~~~~~~## [at] ~~~~~ [dot] org",
        "~~~~.~~~ [at] ~~~~~~~ [dot] com",
        "~~~~~(at)~~~~~.fr",
        "~~~~~~ at ~~~~~ dot com",
    ),
    "ip": (
        "1##.##.#.1##",
        "##.1##.1##.##",
        "1##[.]##[.]#[.]##",
        "2001:%%%:%%%%::%%%%:%%",
        "2001:%%%::#",
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "4#############??",
        "5### #### #### ##??",
        "4###-####-####-##??",
        "4###.####.####.##??",
        "37## ###### ###??",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+44 ## #### ####",
        "+49 ### #######",
        "0## #### ####",
        "0### ######",
        "0# ## ## ## ##",
    ),
    "ssn": ("1##-1#-1###", "5##-##-####"),
    "iban": (
        "DE?? #### #### #### #### ##",
        "GB??^^^^##############",
        "FR??#######################",
    ),
    "secret": ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
}

# Formats labelled as PII only when preceded by a cue word for their entity type.
CONTEXTUAL_PII_TEMPLATES = {
    "phone": ("2#########", "7#########", "5##-####", "6## ### ###"),
    "ssn": ("4########", "2## ## ####"),
    "secret": (
        *("%" * size for size in (16, 20, 24, 32, 40, 64)),
        "*" * 20,
        "*" * 43 + "=",
    ),
}

# Dates, times, amounts, versions, paths and identifiers that also match the candidate patterns.
HARD_NEGATIVE_TEMPLATES = (
    "20##-0#-1#",
    "20##-0#-2# 1#:3#:4#",
    "1#.0#.19##",
    "0#/1#/20##",
    "19##-20##",
    "19## 19## 20## 20##",
    "1#:2#:3#",
    "# ### ###",
    "1# ### ### ###",
    "1.3##.4##.5##",
    "$#####.##",
    "3.################",
    "0.#########",
    "4#.###### -7#.######",
    "# # # # # # # #",
    "1# 2# 3# 4# 5#",
    "1#######",
    "17###########",
    "9#################",
    "978-#-###-#####-#",
    "10.#.#####.####",
    "~~~~~~@#.##.#",
    "~~~~@~~~~~~",
    "~~~~~~~~~~~~@~~~~~~~~~",
    "~~~~~/~~~~~~/~~~~_20##/~~~~~",
    "~~~~~-~~~~~~~-~~~~-20##",
    "~~~~~~~~~~~~~~~~~#",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "AB##^^^^^^^^",
)

_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_PREFIXES = ("", "~~~~~ ~~~ ", "~~~~~~, ", "~~~ ~~~~~.\n")
_SEPARATORS = (" ", ": ", " = ", ' = "', "=", " number ", " is ", " (", "\n")
_SUFFIXES = (
    "",
    " ~~~~ ~~",
    ". ~~~",
    ", ~~~~~",
    "\n~~~",
    '" ~~',
    "!",
    " 0#/2#",
    " ## ~~~~",
    ")",
)


def generate_examples(spark: SparkSession, num_examples: int) -> DataFrame:
    """Generate snippets with one value each, returning their ``text`` and PII ``spans``, if any."""
    cases = [
        (template, "", cues)
        for template in HARD_NEGATIVE_TEMPLATES
        for cues in (("~~~~",), NON_PII_CUES)
    ]
    for entity in ENTITY_TYPES:
        for templates, label_without_cue in (
            (PII_TEMPLATES, entity.name),
            (CONTEXTUAL_PII_TEMPLATES, ""),
        ):
            for template in templates.get(entity.name, ()):
                cases += [
                    (template, entity.name, entity.cues),
                    (template, label_without_cue, ("~~~~",)),
                    (template, "", NON_PII_CUES),
                ]
    templates, labels, cues = zip(*cases)
    case_index = (col("id") % len(cases)).cast("int")
    cue = _random_choice(
        split(lit(["|".join(case_cues) for case_cues in cues])[case_index], r"\|"),
        "cue",
    )
    left_context = concat(
        _random_choice(lit([*_PREFIXES]), "opening"),
        cue,
        _random_choice(lit([*_SEPARATORS]), "link"),
    )
    parts = make_struct(
        kind=lit([*labels])[case_index],
        before=_fill_template(left_context, "before"),
        value=let(
            _fill_template(lit([*templates])[case_index], "value"), _with_checksum
        ),
        after=_fill_template(_random_choice(lit([*_SUFFIXES]), "closing"), "after"),
    )
    start = length("before")
    value_span = make_struct(kind=col("kind"), start=start, end=start + length("value"))
    return (
        spark.range(num_examples)
        .select(inline(array(parts)))
        .select(
            concat("before", "value", "after").alias("text"),
            F.filter(array(value_span), lambda span: span["kind"] != "").alias("spans"),
        )
    )


def _random_int(upper_bound: Column, *seed: Column) -> Column:
    return pmod(xxhash64("id", *seed), upper_bound).cast("int")


def _random_choice(choices: Column, seed: str) -> Column:
    return let(choices, lambda values: values[_random_int(F.size(values), lit(seed))])


def _fill_template(template: Column, seed: str) -> Column:
    alphabets = create_map(*(lit(text) for pair in _ALPHABETS.items() for text in pair))

    def fill_placeholder(char: Column, i: Column) -> Column:
        alphabet = coalesce(try_element_at(alphabets, char), char)
        return alphabet.substr(_random_int(length(alphabet), lit(seed), i) + 1, lit(1))

    return array_join(
        transform(regexp_extract_all(template, lit("(?s)."), 0), fill_placeholder), ""
    )


def _with_checksum(value: Column) -> Column:
    is_card, is_iban = (
        entity.valid for entity in ENTITY_TYPES if entity.name in ("card", "iban")
    )
    candidates = transform(
        sequence(lit(0), lit(99)),
        lambda digits: replace(value, lit("??"), format_string("%02d", digits)),
    )
    valid_candidates = F.filter(
        candidates, lambda x: when(x.rlike("^[A-Z]"), is_iban(x)).otherwise(is_card(x))
    )
    return when(value.contains("??"), valid_candidates[0]).otherwise(value)
