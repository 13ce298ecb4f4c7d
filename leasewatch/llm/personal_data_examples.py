"""Synthetic training data for the PII tagger, for use until labelled corpus data is available.

All names and numbers are randomly generated from the templates below. In a template, ``#`` is a
digit, ``^`` a capitalised word, ``~`` a lower-case word, ``=`` a capital letter and ``%`` a number
up to 255. Square brackets mark the PII span, and braces list alternatives.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from leasewatch.llm.personal_data import CUE_WORDS

EXAMPLES_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

_PERSONAL_TEMPLATES = {
    "email": ["[{~|~.~|~.##|~_~|~##}@{~|~#.~|~.~|~-~}.~]", "[~ {(at)|at} ~ dot ~]"],
    "ip": ["[%.%.%.%]"],
    "card": [
        "{|card |card: }[################]",
        "{|card }[{#### #### #### ####|####-####-####-####|#### ###### #####}]",
    ],
    "phone": [
        "[{+# (###) ###-####|+## # ## ## ## ##|+## ### #######}]",
        "{||call |Phone: |fax }[{(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##}]",
        "{Tel. |tel: |mobile |phone }[{##########|#### ######|###-####}]",
    ],
    "name": [
        "{Mr|Mrs|Ms|Dr|Prof}{.|} [{^|^ ^|^ =. ^}]",
        "{Madame|Monsieur|Mme|Herr|Frau|Señor|Señora|Dear|Name:|name is} [{^|^ ^|^ ^-^}]",
    ],
    "address": [
        "[{#|##|###|####} {^|^ ^} {Street|Avenue|Road|Lane|Boulevard}]",
        "[{{#|##} {rue|avenue|boulevard} {^|~ ^|^ ^}|Calle ^ ##}]",
    ],
    "account": [
        "{|SSN |SSN: }[###-##-####]",
        "{|IBAN |IBAN: }[==## #### #### #### #### ##]",
        "{passport|Passport:} [{=########|#########}]",
    ],
    "birthdate": ["{born|born on|Born|birth:} [{##/##/####|####-##-##|##.##.####}]"],
}

# Hard negatives: strings that resemble PII but are not.
_NEGATIVE_TEMPLATES = [
    "{Version|version} {#|#.#|#.#.#|#.##.#}",
    "{page|order|^|~} {#|##|###|####|######}",
    "{####-##-##|##/##/####|##:##|####-####|#,###.##|$##.##|(####)|ISBN ###-#-##-######-#}",
    "{^ ^|^ ^ ^|^, ^|^. ^ ^|=== ^|==== == =====|~.~|~-~|(~)|@~|~/~|~_~|~'~|https://~.~/~}",
    "{" + CUE_WORDS.replace(" ", "|") + "} ~",
    "{name|name|street|road|card|phone}{.|.|,} ^",
    "{at|At} {~|^|at|At}",
    "{~.~.~|~.~()|#.#|#. ^ ^|## ^ ^|^ ##, ####|^ ^ ^-^|# # ## ###|###,###,###}",
    "{=|=.|=. ^|= ^|^ =. ^|=. =. ^|^. ^|= ~}",
    '{"|}{#~#~##~#|~##~#~|====#==##=======}{"|}',
]

_SEPARATORS = [" "] * 12 + [", ", ". ", ".\n", ": ", "; ", "? ", " - "]


def generate_examples(
    spark: SparkSession, num_examples: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` synthetic sentences labelled with their PII ``spans``."""
    rng = Random(seed)
    return spark.createDataFrame(
        [_generate_example(rng) for _ in range(num_examples)], EXAMPLES_SCHEMA
    )


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    # Add punctuation noise to 20% of texts to mimic menus and spam.
    noise = rng.choice(["", " "]) + rng.choice(string.punctuation) * rng.randint(1, 3)
    separators = [noise + " "] if rng.random() < 0.2 else _SEPARATORS
    text, spans = "", []
    for _ in range(rng.randint(1, 14)):
        text += rng.choice(separators) if text else ""
        draw = rng.random()
        if draw < 0.15:
            kind, templates = rng.choice(list(_PERSONAL_TEMPLATES.items()))
            prefix, value, _ = re.split(
                r"[\[\]]", _fill_template(rng.choice(templates), rng)
            )
            text += prefix + value
            spans.append((kind, len(text) - len(value), len(text)))
        else:
            text += _fill_template(
                rng.choice(_NEGATIVE_TEMPLATES) if draw < 0.4 else "{~|~|^}", rng
            )
    return text, spans


def _fill_template(template: str, rng: Random) -> str:
    while "{" in template:
        template = re.sub(
            r"\{([^{}]*)\}", lambda match: rng.choice(match[1].split("|")), template
        )
    return re.sub("[#^~=%]", lambda match: _sample_placeholder(match[0], rng), template)


def _sample_placeholder(symbol: str, rng: Random) -> str:
    if symbol in "#%":
        return str(rng.randrange(10 if symbol == "#" else 256))
    if symbol == "=":
        return rng.choice(string.ascii_uppercase)
    word = "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(1 + (symbol == "^"), 9))
    )
    return word.capitalize() if symbol == "^" else word
