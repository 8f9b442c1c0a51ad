"""Synthetic labelled examples for bootstrapping a PII tagger. No real personal data is included.

In a template, # is a random digit, and {word}, {Word} and {WORD} are a random word in that case.
{card} is a number that passes the Luhn check, {hex} is a short hexadecimal string and {key} is a
long one.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.pii_patterns import SPANS_SCHEMA, passes_luhn
from halfstar.llm.word_shapes import CUE_WORDS
from halfstar.operators.frames import create_small_df

# Each PII_TEMPLATES entry is (kind, prefixes, value templates), with alternatives separated by "|".
NAME_TEMPLATES = (
    "{Word}|{Word} {Word}|{Word} {Word}|{Word}-{Word} {Word}|{Word} {Word}-{Word}"
)
PII_TEMPLATES = (
    (
        "person",
        "Mr. |Mrs |Dr. |Frau |Prof. Dr. |Dear Ms. |Dear Mr ",
        NAME_TEMPLATES + "|{Word} {WORD}. {Word}",
    ),
    (
        "person",
        "Mr. |Mrs |Dr. ",
        NAME_TEMPLATES + "|{WORD}'{Word}|{Word} {WORD}'{Word}",
    ),
    (
        "person",
        "Dear |my name is |My name is |Name: |Regards, |regards, |Sincerely,\n",
        NAME_TEMPLATES,
    ),
    (
        "address",
        "||at |in |{Word}: ",
        "## {Word} Street|### {Word} {Word} Avenue|# {Word} Road|### {Word} Lane|#### {Word} Ave"
        "|#### {Word} {Word} Blvd|## {Word} {Word} Rd|##### {Word} Drive|###B {Word} St"
        "|## rue {Word}|## rue de {Word}|Calle {Word} ##",
    ),
    (
        "secret",
        """token = "|token: |Token: |api_key="|API_KEY=|key = '|secret: "|Bearer |?token="""
        """|access_token = "|SECRET_KEY = "|secret = |key is |"token": \"""",
        "{key}|{key}|{key}|{word}_{key}|{word}-{key}|{word}_{word}_{key}",
    ),
    (
        "secret",
        """password: |Password: |password=|PASSWORD=|password = "|pwd='|password is """,
        "{word}##|{Word}####|{key}",
    ),
    (
        "telephone",
        "|call |Tel: ",
        "(###) ###-####|###-###-####|###.###.####|## ## ## ## ##",
    ),
    (
        "telephone",
        "||Phone ",
        "+# (###) ###-####|+# ### ### ####|+## ## #### ####|+## ### #######",
    ),
    (
        "telephone",
        "call |Tel: |Tel. |phone: |Fax ",
        "###-####|##########|#### ######|### ### ###",
    ),
    ("identity", "|SSN |number: ", "###-##-####"),
    ("account", "|card |IBAN ", "{card}|{card}|{WORD}## #### #### #### #### ##"),
    (
        "mailbox",
        "|to |mail: ",
        "{word} at {word} dot com|{word} dot {word} at {word} dot org|{word} [at] {word} [dot] net"
        "|{word}(at){word}.com",
    ),
)
# Negative examples: text that only resembles PII, or that the regex patterns already handle.
NON_PII_TEMPLATES = (
    "####-##-##|##/##/####|##.##.####|##:##|##:##:##|Version #.#|version #|v#.##.#|####-####|#-#"
    "|$###.##|#,###,###|##%|#|##|###|####|#####|######|########|##########|############|(####)"
    "|###-###|### ###|ISBN ###-#-###-#####-#|{WORD}-####|{WORD}-#####-##|{WORD} {WORD}-{WORD} #.#"
    "|## {Word} ####|## {Word}|### {Word} {Word}|#### #### #### ####|####-####-####-####"
    '|######################|{word} = "{hex}"|{hex}|{word}_{hex}|{WORD}####|{WORD}##|{key}'
    '|{word} = "{word}"|key = "{word}"|token: {word}|password is {word}|{word}: {key}|key {Word}'
    "|{word} {key} {word}|{key}/{key}+{key}/{hex}|{word}.com/{word}/{key}|{key}.{word}"
    "|Dear Customer|Dear Sir or Madam|Dear Valued Member|Dear all|Regards, Team {Word}|漢字"
    "|##.###.##.###|###.###.###.###|###.##.#.##|#.#.###.#|###.###.##.##|{word}@{word}.org"
    "|{word}.##@{word}#.{word}.com|https://{word}.{word}.com/{word}/####|{Word} {Word}"
    "|{Word} {Word} {Word}|{Word} {WORD} {Word} {Word}|{Word}. {Word}. {Word}|at {word} at|at|at"
    '|At {word}|the name of|the street|a dot|({word})|[{word}]|"{Word} {word}"|{Word}: {Word}'
    "|{word}'s|{word}-{word}|{word};|{word}?|+##|-|* {Word}|<{word}>|{word}/{word}|&|[{WORD}]"
)
WRAPPER_TEMPLATES = (
    *["{}"] * 12,
    '"{}"',
    '"{}"',
    "'{}'",
    "({})",
    "[{}]",
    "漢字{}漢字",
    "{}'s",
)
NOISE_TOKENS = ("!!", "??", "$$$", "%%%", "&&&", "***", "###", "~~", " |", "...")
SEPARATORS = (*[" "] * 12, ", ", ", ", ". ", ". ", ".\n", "\n")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts with labelled ``spans``, to extend with your own examples."""
    rng = random.Random(seed)
    examples = (_generate_example(rng) for _ in range(count))
    return create_small_df(spark, examples, f"text string, spans {SPANS_SCHEMA}")


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    def render_random_template(templates: str) -> str:
        template = rng.choice(templates.split("|"))
        return re.sub(
            r"#|\{\w+\}", lambda match: _fill_placeholder(match[0], rng), template
        )

    text, spans = "", []
    noise = rng.choice(NOISE_TOKENS) if rng.random() < 0.15 else ""
    filler_templates = "{WORD}" if rng.random() < 0.05 else "{word}|" * 9 + "{Word}"
    for _ in range(rng.randint(1, 12)):
        draw = rng.random()
        if draw < 0.2:
            kind, prefixes, value_templates = rng.choice(PII_TEMPLATES)
            opening, closing = rng.choice(WRAPPER_TEMPLATES).split("{}")
            prefix = render_random_template(prefixes)
            value = render_random_template(value_templates)
            text += opening + prefix
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += (
                value + (prefix[-1] if prefix.endswith(("'", '"')) else "") + closing
            )
        elif draw < 0.4:
            text += render_random_template(NON_PII_TEMPLATES)
        else:
            word = (
                rng.choice(CUE_WORDS)
                if draw < 0.44
                else render_random_template(filler_templates)
            )
            text += word[0].upper() + word[1:] if text[-2:-1] in ("", ".") else word
        text += noise + rng.choice(SEPARATORS)
    return text.rstrip(), spans


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder == "#":
        return rng.choice(string.digits)
    if placeholder in ("{hex}", "{key}"):
        return rng.randbytes(4 if placeholder == "{hex}" else 20).hex()
    if placeholder == "{card}":
        payload = "".join(rng.choices(string.digits, k=rng.randint(12, 18)))
        return next(
            payload + digit for digit in string.digits if passes_luhn(payload + digit)
        )
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
    return placeholder.format(word=word, Word=word.capitalize(), WORD=word.upper())
