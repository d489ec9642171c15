"""Synthetic training examples for PII detection, so that no real PII has to be labelled.

Synthetic values are injected into corpus text. Positive examples have one mention identifiable by
its format or by a cue such as "Dear", and other mentions with neither. Negative examples are
repeated just as often but have no identifying mention. Only the skip edges between matching tokens
can distinguish the uncued mentions of the two classes.
"""

import random
import re
import string

from tillbook.llm.pii_patterns import Span, passes_luhn, find_pattern_spans

# Phrases that introduce a PII value, in English, German, French and Spanish.
CUES = {
    "name": (
        *(
            "Dear {},",
            "Mr {}",
            "Mr. {}",
            "Mrs {}",
            "Mrs. {}",
            "Ms {}",
            "Ms. {}",
            "Dr. {}",
        ),
        *("my name is {}", "Name: {}", "signed by {}", "Regards, {}", "Sincerely, {}"),
        *("Herr {}", "Frau {}", "Monsieur {}", "Madame {}", "Señor {}", "Señora {}"),
    ),
    "phone": (
        "phone: {}",
        "phone {}",
        "tel. {}",
        "tel: {}",
        "mobile: {}",
        "fax: {}",
        "call {}",
    ),
    "card": ("card {}", "card: {}", "card number {}", "card number: {}", "visa {}"),
    "secret": (
        "password: {}",
        "password={}",
        'token = "{}"',
        "token: {}",
        "api_key={}",
    ),
}
# Cues that accept a lower-case value. After other cues it is usually prose, as in "die Frau geht".
LOWER_CASE_CUES = (
    *(
        "Dear {},",
        "Mr {}",
        "Mr. {}",
        "Mrs {}",
        "Mrs. {}",
        "Dr. {}",
        "my name is {}",
        "Name: {}",
    ),
    *CUES["secret"],
)
_KINDS = ("name", "name", "name", "phone", "card", "secret", "email", "ip")
_VALUES_PER_TEXT = 4

Example = tuple[str, list[Span]]


def plant_values(background: str, seed: int) -> Example:
    """Inject synthetic values at random positions and return the text with its PII spans."""
    rng = random.Random(seed)
    word_starts = [0, *(match.end() for match in re.finditer(r"\s+", background))]
    sentence_starts = [
        0,
        *(match.end() for match in re.finditer(r"[.!?\n]\s+", background)),
    ]
    mentions = [
        (rng.choice(rng.choice([word_starts, sentence_starts])), *mention)
        for _ in range(_VALUES_PER_TEXT)
        for mention in _generate_mentions(rng)
    ]
    text, spans, cursor = "", [], 0
    for pos, kind, template, value in sorted(mentions):
        text += background[cursor:pos]
        if kind:
            start = len(text) + template.index("{}")
            spans.append(Span(kind, start, start + len(value)))
        is_unique_pos = sum(mention[0] == pos for mention in mentions) == 1
        continues_sentence = is_unique_pos and background[pos : pos + 1].islower()
        endings = [" ", " ", ", "] if continues_sentence else [". ", ", ", "\n"]
        text += template.format(value) + rng.choice(endings)
        cursor = pos
    text += background[cursor:]
    return text, spans + find_pattern_spans(text)


def _generate_mentions(rng: random.Random) -> list[tuple[str, str, str]]:
    """Generate one value's (kind, template, variant) mentions. Negatives have an empty kind."""
    kind = rng.choice(_KINDS)
    canonical, *variants = _generate_variants(kind, rng)
    mentions = [
        ("{}", variant) for variant in rng.choices(variants, k=rng.randint(0, 5))
    ]
    if rng.random() < 0.4:
        return [("", *mention) for mention in mentions]
    if find_pattern_spans(canonical) and (kind not in CUES or rng.random() < 0.5):
        mentions.append(("{}", canonical))
    else:
        cue = rng.choice(CUES[kind])
        variant = rng.choice(variants[:2])
        use_lower_case = (
            kind == "name" and cue in LOWER_CASE_CUES and rng.random() < 0.3
        )
        mentions.append((cue, variants[-1] if use_lower_case else variant))
    return [(kind, *mention) for mention in mentions]


def _generate_variants(kind: str, rng: random.Random) -> list[str]:
    """Generate a value in canonical form, followed by variants that no pattern matches."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    first_name, surname = (
        random_string(string.ascii_lowercase, 3, 11) for _ in range(2)
    )
    digits = random_string(string.digits, 15, 15)
    match kind:
        case "name":
            name = f"{first_name} {surname}".title()
            return [
                name,
                name,
                surname.title(),
                surname.title(),
                surname.upper(),
                surname,
            ]
        case "email":
            handles = [f"{first_name}.{surname}", f"{first_name}_{surname}"]
            return [
                f"{handles[0]}@{random_string(string.ascii_lowercase, 3, 9)}.example",
                *handles,
            ]
        case "ip":
            octets = [str(rng.randint(10, 255)) for _ in range(4)]
            return [separator.join(octets) for separator in ".-_"]
        case "phone":
            area, local = digits[:3], [digits[3:6], digits[6:10]]
            if rng.random() < 0.5:
                local = [area, *local]
            return [
                f"+1 ({area}) {'-'.join(local)}",
                *(sep.join(local) for sep in ("-", "", ".")),
            ]
        case "card":
            (number,) = filter(
                passes_luhn, (digits + check_digit for check_digit in string.digits)
            )
            groups = re.findall("....", number)
            return [
                rng.choice(["", "-"]).join(groups),
                ".".join(groups),
                "_".join(groups),
            ]
    if rng.random() < 0.5:
        return [rng.choice([first_name, first_name.title()])] * 2
    alphabet = rng.choice(["0123456789abcdef", string.ascii_letters + string.digits])
    return [f"{first_name[0]}{digits[0]}{random_string(alphabet, 6, 46)}"] * 2
