"""Synthetic training examples for the PII tagger, for corpora without annotations.

Real texts provide the ordinary tokens, and synthetic mentions with known labels are injected into
them. Repeat mentions and negative examples are both injected without a context cue, so the tagger
can distinguish them only by the skip edges and must learn to use those edges.
"""

import random
import re
import string
from collections.abc import Iterator

from equirank.llm.pii_patterns import Span, is_card_number

# Templates whose context identifies the entity type, in English, German, French and Spanish.
_PERSON_CUES = [
    *(
        f"{title} {{last}}"
        for title in ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Mr", "Dr")
    ),
    *(
        f"{title} {{last}}"
        for title in ("Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")
    ),
    "Dr. {first} {last}",
    "Mrs. {first} {last}",
    "Dear {first},",
    "Dear {first} {last},",
    *(f"Dear {title} {{last}}," for title in ("Mr.", "Mrs.", "Ms.", "Dr.")),
    "my name is {first} {last}",
    "My name is {first}.",
    "Name: {first} {last}",
    "written by {first} {last}",
    "Regards, {first} {last}.",
    "{mailbox}",
    "{mailbox}",
    "write to {mailbox}",
    "{first} {last} <{mailbox}>",
]
_PHONE_CUES = [
    "{phone}",
    "{phone}",
    "{phone} {number}",
    "phone: {national}",
    "Tel. {national}",
]
_CARD_CUES = [
    "{card}",
    "{card}",
    "{number} {card}",
    "{card} {number}",
    "card ending in {tail}",
]

# (cue templates, repeat mention templates) for each entity type.
_MENTION_TEMPLATES = [
    (
        _PERSON_CUES,
        ["{first}", "{last}", "{last}", "{first} {last}", "{last}s", "{last}."],
    ),
    (
        _PERSON_CUES,
        ["{first}", "{last},", "{last}'s", "{shouted}", "\n{last}", ". {first}"],
    ),
    (_PERSON_CUES, ["{low_first}", "{low_last}", "{low_first} {low_last}", "{last}"]),
    (_PHONE_CUES, ["{national}", "{local}"]),
    (_CARD_CUES, ["{tail}", "****{tail}"]),
]
_NUMBER_FORMATS = [
    "0",
    "00",
    "000",
    "0000",
    "0000",
    "0000.",
    "00.00",
    "0000-00-00",
    "000,000",
    "0.0",
]
_SLOT_KINDS = {
    **dict.fromkeys(["first", "last", "shouted", "low_first", "low_last"], "person"),
    **dict.fromkeys(["phone", "national", "local"], "phone"),
    **dict.fromkeys(["card", "tail"], "card"),
    "mailbox": "email",
}

LabelledSegment = tuple[str, str | None]


def inject_synthetic_mentions(text: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert synthetic PII and negative examples between words; return the text and PII spans."""
    phrases = [
        phrase
        for is_pii in (True, False) * 2
        for phrase in _generate_entity_phrases(rng, is_pii)
    ]
    phrases += [[(_random_non_pii_token(rng), None)] for _ in range(4)]
    # Randomize some words so the tagger learns that out-of-vocabulary context does not imply PII.
    words = [
        _random_word(rng) if rng.random() < 0.3 else word for word in text.split(" ")
    ]
    words += [_random_word(rng) for _ in range(3 * len(phrases) - len(words))]
    apply_case = rng.choices([str, str.upper, str.title], [20, 1, 1])[0]
    chunks: list[list[LabelledSegment]] = [[(apply_case(word), None)] for word in words]
    for position, phrase in zip(rng.sample(range(len(words)), len(phrases)), phrases):
        chunks[position] = [*phrase, (" ", None), *chunks[position]]

    parts, spans, offset = [], [], 0
    for chunk in chunks:
        for part, kind in [*chunk, (" ", None)]:
            if kind:
                spans.append(Span(kind, offset, offset + len(part)))
            parts.append(part)
            offset += len(part)
    return "".join(parts[:-1]), spans


def _generate_entity_phrases(
    rng: random.Random, is_pii: bool
) -> Iterator[list[LabelledSegment]]:
    """Yield the phrases for one entity. A negative example has repeats but no cue or labels."""
    cues, repeats = rng.choice(_MENTION_TEMPLATES)
    values = _generate_entity(rng)
    cue = rng.choice(cues)
    cue_text = cue.format(**values).lower()
    valid_repeats = [
        r
        for r in repeats
        if all(values[slot].lower() in cue_text for _, slot in _parse_template_slots(r))
    ]
    # Repeat some negatives many times so the tagger does not treat repetition alone as evidence.
    sampled_repeats = rng.choices(
        valid_repeats,
        k=rng.choice([0, 1, 1, 2, 3, 6] if is_pii else [1, 1, 1, 2, 4, 18]),
    )
    for template in [cue, *sampled_repeats] if is_pii else sampled_repeats:
        yield [
            segment
            for literal, slot in _parse_template_slots(template)
            for segment in (
                (literal, None),
                (values[slot], _SLOT_KINDS.get(slot) if is_pii else None),
            )
        ]


def _parse_template_slots(template: str) -> list[tuple[str, str]]:
    return [
        (literal, slot or "")
        for literal, slot, _, _ in string.Formatter().parse(template)
    ]


def _generate_entity(rng: random.Random) -> dict[str, str]:
    first, last = _random_word(rng), _random_word(rng)
    card_prefix = _random_digits(rng, 15)
    card = next(
        card_prefix + digit
        for digit in string.digits
        if is_card_number(card_prefix + digit)
    )
    local = _random_digits(rng, 3) + rng.choice("-- .") + _random_digits(rng, 4)
    national = rng.choice(["{}) {}", "{}-{}", "{} {}"]).format(
        _random_digits(rng, 3), local
    )
    number = _random_digits(rng, rng.choice([6, 10, 16, 16]))
    return {
        "": "",
        "first": first.title(),
        "last": last.title(),
        "shouted": last.upper(),
        "low_first": first,
        "low_last": last,
        "mailbox": f"{first}{rng.choice('._')}{last}@{_random_word(rng)}.{rng.choice(['com', 'org'])}",
        "phone": f"+{rng.choice([1, 1, 33, 44, 49])} {'(' if ')' in national else ''}{national}",
        "national": national,
        "local": local,
        "card": card,
        "tail": card[-4:],
        "number": number[:12] if is_card_number(number) else number,
    }


def _random_non_pii_token(rng: random.Random) -> str:
    """Return a random number, date, checksum or capitalised word that is not PII."""
    number = re.sub(
        "0", lambda _: rng.choice(string.digits), rng.choice(_NUMBER_FORMATS)
    )
    checksum = rng.choice([str.lower, str.upper])(
        rng.randbytes(rng.choice([4, 16, 20])).hex()
    )
    return rng.choice(
        [
            number,
            number,
            number,
            checksum,
            _random_word(rng).title(),
            _random_word(rng).upper(),
        ]
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))


def _random_digits(rng: random.Random, count: int) -> str:
    return "".join(rng.choices(string.digits, k=count))
