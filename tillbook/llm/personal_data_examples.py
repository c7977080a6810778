"""Generate a small synthetic training set for personal data (PII) detection on unlabelled corpora.

Examples are built from corpus snippets so that the model learns the corpus's ordinary text. Some
have synthetic PII inserted, and others a similar-looking non-PII phrase as a hard negative.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.personal_data import SPANS_SCHEMA, Span, find_well_formed_spans
from tillbook.llm.selection import bounded_sample
from tillbook.llm.tasks import sanitize_text

# Common names and other values for the placeholders in the templates below.
_PLACEHOLDER_VALUES = {
    "first": """Ahmed Ana Anna Carlos Claire David Elena Emma Hans James Jane John José Laura Li
        Maria Mary Michael Olga Pierre Priya Robert Sarah Sofia Thomas""".split(),
    "last": """Brown Chen Davis Doe Dubois García Johnson Jones Khan Kim López Martin Miller Müller
        Nguyen Patel Rossi Schmidt Silva Smith Taylor Williams Wilson""".split(),
    "street": "Ave Avenue Boulevard Drive Lane Rd Road St Street".split(),
    "month": """January February March April May June July August September October November
        December""".split(),
    "domain": "com de edu es fr net org".split(),
}

# Maps each kind to (prefix phrases, value templates). In a template, # is a random digit.
_PII_TEMPLATES = {
    "email": (
        ("", "", "email", "write to", "Contact:"),
        (
            "{word}.##@{word}#.{word}.{domain}",
            "{first}.{last}@{word}.{domain}",
            "{word} [at] {word} [dot] {domain}",
            "{word}(at){word}.{domain}",
            "{word}.{word} [at] {word}.{domain}",
        ),
    ),
    "ip": (("", "", "from", "IP", "host"), ("{byte}.{byte}.{byte}.{byte}",)),
    "card": (
        ("", "", "card", "Card number:", "Visa"),
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
    ),
    "phone": (
        ("", "", "call", "Phone:", "Tel.", "call me at"),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "+## ## #### ####",
        ),
    ),
    "name": (
        (
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr.",
            "Prof.",
            "Dear",
            "my name is",
            "Name:",
            "Herr",
            "Madame",
        ),
        (
            "{first} {last}",
            "{first} {last}",
            "{Word} {Word}",
            "{first} {Word}",
            "{last}",
        ),
    ),
    "address": (
        ("", "lives at", "Address:", "ship to"),
        ("## {Word} {street}", "### {Word} {street}", "#### {last} {street}"),
    ),
    "identity": (
        ("", "SSN", "SSN:", "social security number", "ID"),
        ("###-##-####", "###-##-####", "##.###.###-#"),
    ),
    "birthdate": (
        ("born", "born on", "DOB:", "date of birth:"),
        ("19##-0#-1#", "0#/2#/19##", "{month} #, 19##", "1# {month} 19##"),
    ),
}
_NON_PII_TEMPLATES = (
    "version #.#",
    "v#.#.##",
    "in 19##",
    "on 20##-0#-1#",
    "on {month} #, 20##",
    "0#/1#/20##",
    "at 1#:3#",
    "$#,###.##",
    "##%",
    "##",
    "###",
    "####",
    "#####",
    "########",
    "##,###,###",
    "pages ###-###",
    "19##-20##",
    "## {Word} {word}",
    "{Word} {Word}",
    "the {Word} {Word} {Word}",
    '{word} = "{hex}"',
)
_SNIPPET_CHARS = 160
_FALLBACK_SNIPPET = (
    "The report is in the folder, and it was sent on to all of us. We read it at home."
)


def generate_labelled_examples(docs: DataFrame, *, rows: int = 4000) -> DataFrame:
    """Generate ``rows`` examples of ``text`` and ``spans`` from at most ``rows`` sampled documents.

    Strict regex matches in a snippet are labelled too. If the corpus has no usable text, a
    fallback sentence is used instead.
    """
    max_start_sql = f"greatest(length(text) - {_SNIPPET_CHARS // 2}, 1)"
    start_sql = f"1 + int(pmod(xxhash64(text), {max_start_sql}))"
    snippet_sql = f"substring(text, {start_sql}, {_SNIPPET_CHARS}) AS text"
    sample = bounded_sample(
        docs.select(sanitize_text()).selectExpr(snippet_sql), F.col("text"), rows
    )
    # Drop the first and last word of each snippet, since they may be truncated.
    inner_words = (
        text.split(" ")[1:-1] for text in sample.toArrow()["text"].to_pylist()
    )
    snippets = [words for words in inner_words if words] or [_FALLBACK_SNIPPET.split()]

    rng = random.Random(0)
    examples = [
        _generate_example(rng, snippets[i % len(snippets)]) for i in range(rows)
    ]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    example_type = pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
    table = pa.Table.from_struct_array(pa.array(examples, example_type))
    return docs.sparkSession.createDataFrame(
        table, f"text string, spans {SPANS_SCHEMA}"
    )


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    ascii_words = [
        word.lower() for word in words if word.isascii() and word.isalpha()
    ] or ["word"]
    draw, kind, prefix, value = rng.random(), None, "", ""
    if draw < 0.05:
        kind = "name"
        value = _fill_template(rng, "{first} {last}", ascii_words)
    elif draw < 0.55:
        kind = rng.choice(list(_PII_TEMPLATES))
        prefixes, templates = _PII_TEMPLATES[kind]
        prefix, value = rng.choice(prefixes), _fill_template(
            rng, rng.choice(templates), ascii_words
        )
    elif draw < 0.85:
        value = _fill_template(rng, rng.choice(_NON_PII_TEMPLATES), ascii_words)

    insert_index = rng.choice(
        [0, len(words), *(rng.randint(0, len(words)) for _ in range(6))]
    )
    before = "".join(f"{part} " for part in [*words[:insert_index], prefix] if part)
    after = (
        rng.choice(("", "", ",", ".")) * bool(value)
        + " "
        + " ".join(words[insert_index:])
    )
    start, end = len(before), len(before) + len(value)
    text = before + value + after
    return text, [(kind, start, end)] * bool(kind) + list(find_well_formed_spans(text))


def _fill_template(rng: random.Random, template: str, words: list[str]) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[1]:
            case None:
                return rng.choice(string.digits)
            case "word":
                return rng.choice(words)
            case "Word":
                return rng.choice(words).capitalize()
            case "byte":
                return str(rng.randrange(256))
            case "hex":
                return rng.randbytes(20).hex()
        return rng.choice(_PLACEHOLDER_VALUES[placeholder[1]])

    return re.sub(r"#|\{(\w+)\}", fill_placeholder, template)
