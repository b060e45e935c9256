"""Java regular expressions for the entity types that ``pii`` detects."""

# Common given names by script and gender. A surrogate is drawn from the same group as the original name.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Camille Carmen Elizabeth Emily Emma Fatima Jane Jennifer Julia Laura "
    "Linda Lucía Maria Marie Mary Olivia Patricia Priya Sarah Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Ahmed Carlos Daniel David François Hans James Jean John José Joseph Juan "
    "Jürgen Klaus Lucas Michael Miguel Mohammed Paul Peter Pierre Robert Thomas William",
    ("cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
}
# Honorifics that precede a family name.
TITLES = ("Dr", "Frau", "Herr", "Miss", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra")

NAME_KINDS = ("given_name", "family_name")
WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++(?:[-']?\p{Lu}\p{Ll}++){0,3}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Pattern for each entity type. If several types match, the first one listed takes precedence.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
    "given_name": _GIVEN,
    "family_name": _CAPITALISED_WORD,
}

# Names match only in context: a given name before a capitalised word, or a capitalised word after a
# given name or a title. Cheap lookarounds run first, so the name lists are tried at very few positions.
_NUMBER_PATTERN = "|".join(
    ENTITY_PATTERNS[kind] for kind in ("card", "national_id", "ip_address", "phone")
)
MENTION_PATTERN = "|".join(
    [
        ENTITY_PATTERNS["email"],
        rf"(?=[\d+(])(?:{_NUMBER_PATTERN})",
        rf"(?=\p{{Lu}})(?:{ENTITY_PATTERNS['iban']}"
        rf"|(?=\p{{L}}++ \p{{Lu}}\p{{Ll}})(?:{_GIVEN})"
        rf"|(?<=\p{{Ll}} )(?<={WORD_START}(?:{_GIVEN}) ){_CAPITALISED_WORD}"
        rf"|(?<=\p{{Lu}}\p{{Ll}}{{1,3}}\.? )(?<={WORD_START}(?:{'|'.join(TITLES)})\.? ){_CAPITALISED_WORD})",
    ]
)
