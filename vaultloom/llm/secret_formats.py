"""Generate synthetic labelled findings from common credential and false-positive formats.

These examples bootstrap a detector for a corpus that has no labelled findings yet. All values are
randomly generated; none is a real credential.
"""

from __future__ import annotations

import re
import string
from random import Random

from vaultloom.llm.char_cnn import Snippet
from vaultloom.llm.secret_detector import CONTEXT_CHARS, LabelledSnippet

_ALPHABETS = {
    "letters": "aaabcddeeeeéfghhiijklmnnoopqrrssttuvwxyz",
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "caps": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "typed": string.ascii_letters + string.digits + "!#$%*?",
    "marks": "!#$%&*?",
    "mask": "x",
    "stars": "*",
}

# Expansions for each `{name}`. `{alphabet:low-high}` expands to `low` to `high` random characters.
_GRAMMAR = {
    "issued": (
        "ghp_{alnum:36-36}",
        "glpat-{urlsafe:20-20}",
        "xoxb-{digits:11-13}-{digits:11-13}-{alnum:24-24}",
        "sk_live_{alnum:24-32}",
        "sk-{alnum:32-48}",
        "AIza{urlsafe:35-35}",
        "AKIA{caps:16-16}",
        "npm_{alnum:36-36}",
        "eyJ{urlsafe:17-33}.eyJ{urlsafe:20-50}.{urlsafe:43-43}",
    ),
    "random": (
        "{hex:16-64}",
        "{alnum:16-48}",
        "{base64:22-43}=",
        "{urlsafe:20-43}",
        "{uuid}",
    ),
    "uuid": ("{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",),
    "password": (
        "{typed:8-18}",
        "{alnum:8-15}",
        "{Word}{Word}{digits:1-4}{marks:0-1}",
        "{word}{digits:2-4}{marks:0-1}{word}",
        "{word}{word}{digits:1-4}{marks:0-2}",
    ),
    "placeholder": (
        "${WORD}_{WORD}",
        "<{word}-{word}>",
        "your_{word}_here",
        "{mask:6-24}",
        "{stars:6-16}",
        "os.environ[",
        "{word}.{word}_{word}",
        "get_{word}({word})",
        "{word}{word}{stop}",
        "[REDACTED]",
    ),
    "ordinary": (
        "{word}{word}{word}{word}{stop}",
        "{Word}{word}{word}{word}{stop}",
        "{WORD}{WORD}{WORD}",
        "{word}{Word}{Word}{Word}",
        "{Word}{Word}{digits:0-2}{Word}",
        "{word}_{word}_{word}{digits:0-2}",
        "/{word}/{word}{digits:0-2}/{word}.{word}",
        "//{word}{digits:0-3}.{domain}/{word}/{digits:1-7}{stop}",
        "{word}.{word}{digits:1-5}",
        "{word}{digits:1-4}.{word}.{domain}",
        "{word}-{word}-{digits:1-1}.{digits:1-2}.{digits:1-2}",
        "20{digits:2-2}-{digits:2-2}-{digits:2-2}T{digits:2-6}",
        "{digits:13-19}{stop}",
        "{digits:4-4}-{digits:4-4}-{digits:4-4}-{digits:4-4}",
        "+{digits:1-2}-{digits:3-3}-{digits:3-4}-{digits:4-4}",
    ),
    "secret_name": tuple(
        "password passwd pwd pass passphrase secret client_secret token auth_token auth api_key"
        " apiKey access_key private_key credentials PASSWORD DB_PASS SECRET_KEY API_TOKEN".split()
    ),
    "public_name": tuple(
        "commit revision sha256 md5 checksum digest etag id request_id uuid trace build version"
        " cache_key sort_key primary_key public_key".split()
    ),
    "assigns": ("=", " = ", ": ", '="', ' = "', " = '", '": "', " => '", " is "),
    "secret_cue": ("{secret_name}{assigns}",) * 5
    + ("Authorization: Bearer ", "Bearer "),
    "domain": ("com", "org", "net", "example"),
    "stop": ("", "", ".", ","),
    "close": (" ", " ", "\n", '" ', "'\n", '",\n', ";\n"),
    "gap": (" ",) * 8 + (", ", ". ", ".\n", " | ", "{marks:1-3} "),
    "filler": ("{word}{gap}",) * 8
    + ("{Word}{gap}", "{WORD}{gap}", "{digits:1-8}{gap}"),
    "prose": ("{filler}" * 7,) * 4 + ("{filler}", ""),
}

# Each template is (before, value, after, is_secret).
_EXAMPLE_TEMPLATES = (
    ("", "{issued}", " ", True),
    ("{word}{assigns}", "{issued}", "{close}", True),
    ("{secret_cue}", "{issued}", "{close}", True),
    ("{secret_cue}", "{random}", "{close}", True),
    ("{secret_name}{assigns}", "{random}", "{close}", True),
    ("{secret_name}{assigns}", "{password}", "{close}", True),
    ("{word}://{word}:", "{password}", "@{word}.{domain}/", True),
    ("", "{ordinary}", " ", False),
    ("", "{ordinary}", "@{word}.{domain} ", False),
    ("{word}@", "{ordinary}", " ", False),
    ("https:", "{ordinary}", "{close}", False),
    ("{public_name}{assigns}", "{ordinary}", "{close}", False),
    ("{public_name}{assigns}", "{random}", "{close}", False),
    ("{public_name} ", "{random}", " ", False),
    ("", "{uuid}", " ", False),
    ("{secret_cue}", "{placeholder}", "{close}", False),
    ("{word}://{word}:", "{placeholder}", "@{word}.{domain}/", False),
)

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+)-(\d+))?\}")
_CASE_CONVERTERS = {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}


def generate_format_examples(
    count: int = 12_000, seed: int = 0
) -> list[LabelledSnippet]:
    """Generate `count` labelled findings with synthetic context, deterministically for `seed`."""
    rng = Random(seed)

    def expand(template: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(fill_placeholder, template)

    def fill_placeholder(match: re.Match) -> str:
        name, low, high = match.groups()
        if low:
            return "".join(
                rng.choices(_ALPHABETS[name], k=rng.randint(int(low), int(high)))
            )
        if name in _CASE_CONVERTERS:
            letters = rng.choices(_ALPHABETS["letters"], k=rng.randint(2, 7))
            return _CASE_CONVERTERS[name]("".join(letters))
        return expand(rng.choice(_GRAMMAR[name]))

    examples = []
    for before, value, after, is_secret in rng.choices(_EXAMPLE_TEMPLATES, k=count):
        before = expand("{prose}" + before)
        after = expand(after + "{prose}")
        value = expand(value).replace("é", "e").replace("É", "E")
        examples.append(
            (Snippet(before[-CONTEXT_CHARS:], value, after[:CONTEXT_CHARS]), is_secret)
        )
    return examples
