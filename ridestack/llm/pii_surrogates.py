"""Replace personal data by surrogates that read alike.

E-mail addresses, telephone numbers, payment cards, bank accounts, social security numbers, IP addresses
and names after a title are found by pattern, and so are the surnames where they stand alone in the same
text. Initials after a title change, those after a given name are left out. Each entity gets a surrogate derived from a secret key and the entity itself: the same entity has
the same surrogate in every document, however it is punctuated, and the surrogate keeps its kind,
format, script and gender. All entities of the corpus are then checked together: no two may share
a surrogate, and none may be the real data of somebody else; those that do are derived again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Titles that tell no gender stand with the first ones.
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Dr", "Prof")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа")
# Given names and the syllables of surnames, by script.
NAMES = {
    "latin": {
        "male": ("Adam", "Bruno", "Carl", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Simon", "Victor"),
        "female": ("Alice", "Bella", "Clara", "Diana", "Emma", "Helena", "Julia", "Laura", "Maria", "Nora", "Sara", "Vera"),
        "surname": ("bar", "den", "fal", "gor", "hal", "kel", "lan", "mer", "nor", "pel", "ral", "sen", "tor", "val", "wen", "zel"),
    },
    "cyrillic": {
        "male": ("Антон", "Борис", "Виктор", "Иван", "Лев", "Олег", "Павел", "Роман"),
        "female": ("Анна", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Мария", "Ольга"),
        "surname": ("бар", "вел", "гор", "дан", "кор", "лан", "мар", "нов", "пел", "рад", "сен", "тор", "фал", "хал", "чер", "шел"),
    },
}
TITLE = "(?:" + "|".join(MALE_TITLES + FEMALE_TITLES) + r")\b\.?"
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}++(?:-\p{Lu}\p{L}++)?"
INITIALS = r"(?:\p{Lu}\.[ -]?)+"
# Between two digits of a telephone number stands at most one of these.
GAP = "[ ./-]?"
PHONES = (
    # International: + and 8 to 15 digits, the area code perhaps in brackets.
    rf"(?<![\d+])\+(?=(?:[ ./()-]{{0,2}}\d){{8}})\d{{1,3}}(?:{GAP}\(\d{{1,5}}\))?(?:{GAP}\d){{3,11}}\d(?!\d)",
    # National with a leading 0, but neither a date nor the end of another number.
    rf"(?<![\w+])(?<!\d[.,/:-])(?!\d\d[./-]\d\d[./-]\d{{4}})00?[1-9](?:{GAP}\d){{6,11}}\d(?!\d)",
    # National with the area code in brackets, which is not a year.
    rf"(?<![\d+])(?!\((?:1[89]|20)\d\d\))\(\d{{2,5}}\){GAP}\d(?:{GAP}\d){{4,8}}\d(?!\d)",
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{4}(?!\d)",
)
# What a telephone number keeps: its country code, or the zeros before an area code.
DIALLED_FIRST = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|\(?0+)"
PATTERNS = {
    # Possessive, as a repeated group that can be given back overflows the stack on long names.
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "ip6": r"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    # International bank account numbers hold mostly digits.
    "account": r"(?<![A-Za-z0-9])(?=[A-Z]{2}(?:[A-Z ]{0,6}\d){8})[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}(?:([ -]?)\d{4})(?:[ -]?\d{4}){1,2}(?:[ -]?\d{1,3})?(?!\d)",
    "phone": "|".join(PHONES),
    "name": rf"\b{TITLE} (?:{INITIALS})?{NAME}(?: (?:{INITIALS})?{NAME})?",
}
ENTITY = "|".join(PATTERNS.values())
DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
SMALL_TABLE = 10_000  # documents; up to this many are broadcast


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where the value is planned and worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _kind(entity: Column) -> Column:
    digits = F.length(F.regexp_replace(entity, r"\D", ""))
    return (
        F.when(entity.contains("@"), "email").when(entity.contains(":"), "ip6").when(entity.rlike(r"^[A-Z]{2}\d{2}"), "account")
        .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "social").when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
        .when(entity.rlike("^[mf] "), "given").when(digits == 0, "name").when((digits >= 12) & ~entity.rlike("^[+(0]"), "card")
        .otherwise("phone")
    )


def _title(entity: Column) -> Column:
    """The title before a name; null for other entities and for a surname alone."""
    return F.when(_kind(entity) == "name", F.nullif(F.regexp_extract(entity, f"^({TITLE}) ", 1), F.lit("")))


def _initials(entity: Column) -> Column:
    """Initials between title and surname; null where there are none."""
    return F.nullif(F.regexp_extract(entity, f"^{TITLE} ({INITIALS})", 1), F.lit(""))


def parts(entity: Column) -> Column:
    """What has a surrogate of its own: a person's given name, after an m or f for the gender, and the surname.

    So a person is the same with another title or without the given name. Initials are no part: there are too few of
    them to give each its own. Other entities have one part.
    """
    title = _title(entity)
    words = F.split(F.regexp_replace(F.substr(entity, F.length(title) + 2), INITIALS, ""), " ")
    gender = F.when(F.regexp_replace(title, r"\.", "").isin(*FEMALE_TITLES), "f ").otherwise("m ")
    return F.when(title.isNull(), F.array(entity)).when(
        F.size(words) > 1, F.array(F.concat(gender, F.get(words, 0)), F.get(words, 1))).otherwise(words)


def identity(entity: Column) -> Column:
    """What stays the same when an entity, or a part of a name, is written in another way: `kind:value`."""
    def kind_and_value(entity: Column, kind: Column) -> Column:
        value = (
            F.when(kind.isin("card", "phone", "social"), F.regexp_replace(entity, r"\D", ""))
            .when(kind == "account", F.regexp_replace(entity, " ", "")).otherwise(F.lower(entity))
        )
        return F.concat_ws(":", kind, value)

    return _let(entity, lambda entity: _let(_kind(entity), lambda kind: kind_and_value(entity, kind)))


def _bytes(key: str, who: Column, attempt: Column) -> Column:
    """Hexadecimal digits derived from key, entity and attempt; 128 of them."""
    return F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), who), 512)


def _number(stream: Column, at, below: int) -> Column:
    """A number under `below` from the four digits of the stream after place `at`."""
    return F.conv(F.substr(stream, F.lit(at) + 1, F.lit(4)), 16, 10).cast("int") % below


def _respell(entity: Column, stream: Column, from_place: Column) -> Column:
    """Replace digits by digits and ASCII letters by letters of the same case, from the given place on.

    The n-th letter or digit depends on the n-th part of the stream only, so other punctuation
    changes nothing else. The stream repeats after 32 places.
    """
    def respelt(char: Column, place: Column, stream: Column) -> Column:
        number = _number(stream, F.pmod(place, F.lit(32)) * 4, 26)
        lower = F.substr(F.lit(LETTERS), number + 1, F.lit(1))
        return (
            F.when(place < from_place, char)
            .when(char.rlike("^[0-9]$"), F.substr(F.lit(DIGITS), number % 10 + 1, F.lit(1)))
            .when(char.rlike("^[a-z]$"), lower).when(char.rlike("^[A-Z]$"), F.upper(lower)).otherwise(char)
        )

    chars = F.filter(F.split(entity, ""), lambda c: c != "")
    return _let(stream, lambda once: F.array_join(F.transform(chars, lambda c, at: respelt(c, at, once)), ""))


def _name(part: Column, stream: Column, attempt: Column) -> Column:
    """A given name or surname. Later attempts are longer, so that there are enough for all."""
    def pick(options: tuple[str, ...], at: int) -> Column:
        return F.get(F.array(*map(F.lit, options)), _number(stream, at, len(options)))

    def made(names: dict[str, tuple[str, ...]]) -> Column:
        def syllables(*places: int) -> Column:
            return F.concat(*(pick(names["surname"], at) for at in places))

        more = F.concat(F.when(attempt > 0, syllables(24, 28)).otherwise(""), F.when(attempt > 1, syllables(32, 36, 40)).otherwise(""))
        given = F.when(part.startswith("f "), pick(names["female"], 0)).otherwise(pick(names["male"], 0))
        return F.when(part.rlike("^[mf] "), F.concat(F.substr(part, F.lit(1), F.lit(2)), given, more)).otherwise(
            F.initcap(F.concat(syllables(4, 8, 12, 16, 20), more)))

    return F.when(part.rlike(r"\p{IsCyrillic}$"), made(NAMES["cyrillic"])).otherwise(made(NAMES["latin"]))


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an entity or a part of a name, in its own format.

    Cards keep their first digit, bank accounts their country and telephone numbers their country code or leading zeros; an e-mail address keeps
    its top-level domain, and all parts of an IP address stay in range. Where the corpus leaves few of a form free,
    later attempts are longer.
    """
    return _let(entity, lambda entity: _let(_kind(entity), lambda kind: _let(
        _bytes(key, identity(entity), attempt), lambda stream: _derived(entity, kind, stream, attempt))))


def _derived(entity: Column, kind: Column, stream: Column, attempt: Column) -> Column:
    """The surrogate made from the stream of an entity."""
    digits = F.regexp_replace(entity, F.when(kind == "account", " ").otherwise(r"\D"), "")
    # Numbers are respelt without punctuation, then put back into the punctuation of the entity.
    kept = F.when(kind == "card", F.lit(1)).when(kind == "account", F.lit(2)).otherwise(F.length(F.regexp_replace(F.regexp_extract(entity, DIALLED_FIRST, 0), r"\D", "")))
    fresh = _respell(digits, stream, kept)
    shape = F.filter(F.split(entity, ""), lambda c: c != "")
    filled = F.aggregate(
        shape, F.struct(F.lit("").alias("out"), F.lit(0).alias("used")),
        lambda acc, c: F.when(c.rlike("^[0-9A-Z]$"), F.struct(
            F.concat(acc["out"], F.substr(fresh, acc["used"] + 1, F.lit(1))).alias("out"), (acc["used"] + 1).alias("used")))
        .otherwise(F.struct(F.concat(acc["out"], c).alias("out"), acc["used"].alias("used"))),
        lambda acc: acc["out"])
    ending = F.regexp_extract(entity, r"\.[A-Za-z0-9-]+$", 0)
    letters = F.translate(F.substr(stream, F.lit(1), 4 * attempt), DIGITS, "ghijklmnop")
    more_digits = F.translate(F.substr(stream, F.lit(1), F.greatest(attempt - 3, F.lit(0))), "abcdef", "012345")
    address = F.concat(letters, _respell(F.substr(entity, F.lit(1), F.length(entity) - F.length(ending)), stream, F.lit(0)), ending)
    ip = F.concat_ws(".", _number(stream, 0, 223) + 1, *(_number(stream, at, 256) for at in (4, 8, 12)))
    # The range that is set aside for examples.
    ip6 = F.concat_ws(":", F.lit("2001"), F.lit("db8"), *(F.substr(stream, F.lit(at), F.lit(4)) for at in range(1, 25, 4)))
    return (
        F.when(kind == "email", address).when(kind == "ip", ip).when(kind == "ip6", ip6).when(kind.isin("name", "given"), _name(entity, stream, attempt))
        .otherwise(F.concat(filled, more_digits))
    )


def _pattern(entities: Column) -> Column:
    """The pattern for a text with these entities: surnames that follow a title are also found alone."""
    titled = F.filter(entities, lambda e: _title(e).isNotNull())
    surnames = F.array_distinct(F.transform(titled, lambda e: F.element_at(parts(e), -1)))
    alone = F.concat(F.lit(rf"{ENTITY}|(?<![\p{{L}}'’-])(?:"), F.array_join(surnames, "|"), F.lit(r")(?![\p{L}-]|['’]\p{Lu})"))
    return F.when(F.size(surnames) > 0, alone).otherwise(F.lit(ENTITY))


def find_entities(text: Column) -> Column:
    """All entities of a text in order. Texts without a digit, an @ or a title aren't searched."""
    possible = text.rlike("[0-9@]")
    for title in MALE_TITLES + FEMALE_TITLES:
        possible = possible | text.contains(title)
    found = F.when(possible, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return _let(found, lambda found: F.when(
        F.exists(found, lambda e: _title(e).isNotNull()), F.regexp_extract_all(text, _pattern(found), F.lit(0))).otherwise(found))


def derive_again(entities: DataFrame, key: str) -> DataFrame:
    """(who, attempt) for the entities whose first surrogate can't be used.

    `entities` has one row per identity `who`, with one way to write it. A surrogate is refused if it is
    the identity of a real entity, or if an entity earlier in order has it too.
    """
    state = entities.select("who", "entity", F.lit(0).alias("attempt"))
    while True:
        state = state.withColumn("stands_for", identity(surrogate(F.col("entity"), key, F.col("attempt")))).checkpoint()
        claims = state.select(F.col("stands_for").alias("value"), "who", F.col("attempt")).union(
            state.select(F.col("who").alias("value"), F.lit("").alias("who"), F.lit(-1).alias("attempt")))
        # The real owner comes before everybody, then who had to move least.
        taken = claims.groupBy("value").agg(F.min(F.struct("attempt", "who")).alias("first"), F.count("*").alias("n")).where("n > 1")
        refused = (
            state.join(taken.select("value", F.col("first.who").alias("holder")), F.col("stands_for") == F.col("value"))
            .where("who <> holder").select(F.col("who").alias("moved")).checkpoint()
        )
        if refused.isEmpty():
            return state.where("attempt > 0").select("who", "attempt")
        state = state.join(refused, F.col("who") == F.col("moved"), "left").select(
            "who", "entity", (F.col("attempt") + F.col("moved").isNotNull().cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Every input row with the surrogates in its text, and `n_entities`, how many were replaced.

    The text around the entities stays as it is. A null text stays null and an empty one empty.
    Repeated rows get equal texts; other columns pass through, except one named `n_entities`. An entity
    that fills the corpus is reduced to one row before it is checked.
    """
    found = docs.select(F.xxhash64(text).alias("digest"), F.explode(find_entities(F.col(text))).alias("entity"))
    found = found.distinct().select("digest", F.explode(parts(F.col("entity"))).alias("entity"))
    found = found.select("digest", "entity", identity(F.col("entity")).alias("who")).distinct().checkpoint()
    again = derive_again(found.groupBy("who").agg(F.min("entity").alias("entity")), key)
    attempts = (
        found.select("digest", "who").distinct().join(again, "who").groupBy("digest")
        .agg(F.map_from_entries(F.collect_list(F.struct("who", "attempt"))).alias("_attempts")).checkpoint()
    )
    few = attempts.limit(SMALL_TABLE + 1).count() <= SMALL_TABLE
    whole = docs.join(F.broadcast(attempts) if few else attempts, F.xxhash64(text) == F.col("digest"), "left")
    moved = F.coalesce("_attempts", F.create_map().cast("map<string,int>"))

    def changed_part(part: Column) -> Column:
        new = surrogate(part, key, F.coalesce(F.element_at(moved, identity(part)), F.lit(0)))
        return F.regexp_replace(new, "^[mf] ", "")

    def changed_initials(entity: Column) -> Column:
        return _respell(F.trim(_initials(entity)), _bytes(key, entity, F.lit(0)), F.lit(0))

    changed = F.transform("_entities", lambda e: F.concat_ws(" ", _title(e), changed_initials(e), F.transform(parts(e), changed_part)))
    between = F.split(F.col(text), _pattern(F.col("_entities")))
    # There is one piece of text more than there are entities.
    joined = F.array_join(F.zip_with(between, changed, lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    return (
        whole.withColumn("_entities", find_entities(F.col(text)))
        .withColumn(text, F.when(F.size("_entities") > 0, joined).otherwise(F.col(text)))
        .withColumn("n_entities", F.size("_entities"))
        .select(*(c for c in docs.columns if c != "n_entities"), "n_entities")
    )
