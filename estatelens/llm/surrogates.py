"""Replaces personal data in texts by made-up data of the same kind and form.

The same value gets the same surrogate everywhere, and different values get different ones, so who
is who stays readable. Surrogates follow from a secret key. Everything here is expressed in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.common import cut_lineage

_WORD = r"\p{L}\p{N}"
#: Forms of address by gender, with the given names that stand in for real ones, by script.
MALE = r"Mr|MR|Herr|HERR|Monsieur|Señor|Sr|г-н|κ\."
FEMALE = r"Mrs|MRS|Ms|MS|Miss|MISS|Frau|FRAU|Madame|Mme|Señora|Sra|г-жа|κα"
#: These leave the gender to the given name.
NEUTRAL = r"Dr|DR|Doctor|Prof|PROF|Professor|Доктор"
#: A word of a name; a possessive ending is not part of it.
NAME_WORD = r"\p{Lu}(?:[\p{L}-]|'(?!s(?!\p{L})))+"
GIVEN_NAMES = {
    ("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas", "Leon", "Marco", "Noel", "Oscar", "Paul", "Simon", "Tomas", "Victor"],
    ("female", "latin"): ["Alma", "Bianca", "Clara", "Diana", "Elena", "Flora", "Greta", "Helena", "Ines", "Julia", "Laura", "Marta", "Nora", "Olivia", "Petra", "Sonia"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Захар", "Иван", "Кирилл", "Лев", "Марк", "Никита", "Олег", "Павел", "Роман", "Степан"],
    ("male", "greek"): ["Αλέξης", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος", "Πέτρος", "Σπύρος", "Στέλιος"],
    ("female", "greek"): ["Άννα", "Βάσω", "Ελένη", "Ζωή", "Ιωάννα", "Κατερίνα", "Μαρία", "Σοφία"],
    ("female", "cyrillic"): ["Алла", "Вера", "Галина", "Дарья", "Ева", "Жанна", "Зоя", "Инна", "Кира", "Лада", "Мария", "Нина", "Ольга", "Полина", "Раиса", "Софья"],
}
#: Numbers after +1 have ten digits, so what follows them is never part of them.
_TEN_DIGITS = r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
#: Others have up to 15 digits and end before a network address or any short number with a dot in it.
_INTERNATIONAL = (
    r"\+\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})(?:(?! (?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d))[ .-]?\d{2,5}){2,4}"
    r"(?!(?<= \d{2,3})\.\d)(?<!\+" + r"[ .()-]{0,2}\d" * 16 + r"[\d .()-]{0,24})"
)
#: What is looked for, in this order where several could begin at the same place.
PATTERNS = {
    "email": rf"(?<![{_WORD}._%+-])[{_WORD}._%+-]++@[{_WORD}-]++(?:\.[{_WORD}-]++)+",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "address6": r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": rf"(?<![\w+])(?:{_TEN_DIGITS}|{_INTERNATIONAL}|(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}})(?!\w)",
    "name": rf"(?<![{_WORD}])(?:{MALE}|{FEMALE}|{NEUTRAL})\.? {NAME_WORD}(?: {NAME_WORD})?",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: Attempts after which a surrogate may grow by a character, for forms with few possible values.
SAME_LENGTH = 8
#: Marks of the parts of a value: a given name, and the last name or all of any other value.
GIVEN, WHOLE = "given:", "whole:"
#: Attempts to find a free given name in the lists before one is made up.
LISTED = 4
#: Forms of made-up given names; an even length ends in a vowel.
GIVEN_FORMS = {"male latin": "Aaaaa", "female latin": "Aaaaaa", "male cyrillic": "Ааааа", "female cyrillic": "Аааааа", "male greek": "Ααααα", "female greek": "Αααααα"}
#: Endings of last names that tell the gender and stay.
GENDER_ENDING = r"(?:[оеё]в|[иы]н|ск)(?:а|ая|ий)?$"


def _kind(value: Column) -> Column:
    found = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        found = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(found)
    return found


def _shouted(text: Column) -> Column:
    return (F.upper(text) == text) & (F.lower(text) != text) & (F.length(text) > 1)


def _plain_name(name: Column) -> Column:
    """A name as it is usually written, also where it stands in capitals."""
    return F.when(_shouted(name), F.initcap(F.lower(name))).otherwise(name)


def _normal(kind: Column, own: Column) -> Column:
    """What a value is known by, however it is written: letter case and separators don't tell values apart."""
    digits = F.regexp_replace(own, r"\D", "")
    country = F.regexp_extract(own, r"^\+(\d{1,3})(?=[ .(-])", 1)
    abroad = F.concat(F.lit("+"), country, F.lit(" "), F.substring(digits, F.length(country) + 1, F.length(digits)))
    phone = (
        F.when(own.rlike(rf"^{_TEN_DIGITS}$"), F.substring(digits, 2, 10))
        .when(country != "", abroad)
        .otherwise(F.concat(F.regexp_extract(own, r"^(\+?)", 1), digits))
    )
    return (
        F.when(kind == "phone", phone).when(kind == "card", digits)
        .when(kind.isin("email", "address6"), F.lower(own))
        .when((kind == "name") | kind.contains(" "), _plain_name(own)).otherwise(own)
    )


def _written_as(kind: Column, own: Column, made: Column) -> Column:
    """A surrogate in the form of the value that it stands for."""
    digits = F.regexp_replace(made, r"\D", "")
    digits = F.when((kind == "phone") & own.rlike(rf"^{_TEN_DIGITS}$"), F.concat(F.lit("1"), digits)).otherwise(digits)

    def digit(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(own, F.lit(1), i), r"\D", ""))
        return F.when(c.rlike(r"\d"), F.substring(digits, before + 1, F.lit(1))).otherwise(c)

    filled = F.array_join(F.transform(F.split(own, ""), digit), "")
    # A surrogate may have more digits where few of the length of the value are left.
    more = F.substring(digits, F.length(F.regexp_replace(own, r"\D", "")) + 1, F.length(digits))
    return F.when(kind.isin("phone", "card"), F.concat(filled, more)).when(_shouted(own), F.upper(made)).otherwise(made)


def _draw(digest: Column, place: Column, letters: str) -> Column:
    """The letter of ``letters`` that the digest picks for a place."""
    byte = F.conv(F.substring(digest, (place * 2) % 62 + 1, F.lit(2)), 16, 10).cast("int")
    return F.substring(F.lit(letters), (byte + place) % len(letters) + 1, F.lit(1))


def surrogate(kind: Column, core: Column, key: str, attempt: Column) -> Column:
    """A made-up value for ``core`` with its length, separators, letter case and script.

    Country codes, top-level domains and the first digit of cards stay; addresses keep to their range
    and a card with a right check digit gets one. Given names, whose kind is a gender and a script,
    come from a list at first and do not keep their length.
    """
    digest = F.sha2(F.concat_ws("\u0000", F.lit(key), kind, attempt.cast("string"), core).cast("binary"), 256)
    shape = F.concat(core, F.repeat(F.lit("0"), F.greatest(attempt - SAME_LENGTH, F.lit(0))))
    shape = F.when(kind == "name", F.concat(core, F.repeat(F.lit("a"), F.greatest(attempt - SAME_LENGTH, 5 - F.length(core), F.lit(0))))).otherwise(shape)
    for given, form in GIVEN_FORMS.items():
        shape = F.when(kind == given, F.concat(F.lit(form), F.repeat(F.lit(form[-2:]), F.greatest(attempt - SAME_LENGTH, F.lit(0))))).otherwise(shape)
    # How much at the beginning and the end stays as it is.
    head = F.when(kind == "phone", F.length(F.regexp_extract(core, r"^(\+\d{1,3}(?=[ .(-]))?", 1)))
    head = head.when(kind == "card", 1).when(kind == "account", 2).otherwise(0)
    tail = F.when(kind == "email", F.length(F.regexp_extract(core, r"(\.[^.@]+)$", 1)))
    tail = tail.when((kind == "name") & (attempt < SAME_LENGTH), F.length(F.regexp_extract(core, GENDER_ENDING, 0))).otherwise(0)

    def letter(c: Column, i: Column) -> Column:
        vowel = i % 2 == 1
        latin = F.when(vowel, _draw(digest, i, "aeiou")).otherwise(_draw(digest, i, "bdfgklmnprstvz"))
        russian = F.when(vowel, _draw(digest, i, "аеиоу")).otherwise(_draw(digest, i, "бвгдклмнпрстз"))
        greek = F.when(vowel, _draw(digest, i, "αεηιου")).otherwise(_draw(digest, i, "βγδζκλμνπρστ"))
        drawn = F.when(c.rlike(r"\p{IsCyrillic}"), russian).when(c.rlike(r"\p{IsGreek}"), greek).otherwise(latin)
        drawn = F.when(kind == "address6", _draw(digest, i, "abcdef")).otherwise(drawn)
        return (
            F.when((i < head) | (i >= F.length(shape) - tail), c)
            .when(c.rlike(r"\p{N}"), _draw(digest, i, "0123456789"))
            .when(c.rlike(r"\p{Lu}"), F.upper(drawn))
            .when(c.rlike(r"\p{L}"), drawn)
            .otherwise(c)
        )

    made = F.array_join(F.transform(F.split(shape, ""), letter), "")
    octets = [(F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string") for k in range(4)]
    with_check = F.concat(F.regexp_extract(made, r"^(.*)\d$", 1), (F.pmod(-_luhn(F.regexp_replace(made, r"\d$", "0")), F.lit(10))).cast("string"))
    pick = F.conv(F.substring(digest, 1, 4), 16, 10).cast("int")
    for (gender, script), names in GIVEN_NAMES.items():
        listed = F.element_at(F.array(*map(F.lit, names)), pick % len(names) + 1)
        made = F.when((kind == f"{gender} {script}") & (attempt < LISTED), listed).otherwise(made)
    return (
        F.when(kind == "address", F.concat_ws(".", *octets))
        .when((kind == "card") & (_luhn(core) % 10 == 0), with_check)
        .otherwise(made)
    )


def _luhn(number: Column) -> Column:
    """The weighted digit sum of a card number; a multiple of ten if its check digit is right."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")

    def weighted(digit: Column, i: Column) -> Column:
        value = F.coalesce(digit.try_cast("int"), F.lit(0)) * (i % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.transform(digits, weighted), F.lit(0), lambda a, b: a + b)


def _parts() -> Column:
    """What gets a surrogate of its own in ``value``: itself or the last name, and a given name if there is one.

    Each has ``part``, which names it among those of a text, ``own``, how it is written there, and ``before``, what
    stands before its surrogate.
    """
    value, is_name = F.col("value"), F.col("kind") == "name"
    address = F.when(is_name, F.regexp_extract(value, r"^([^ ]+ )", 1)).otherwise("")
    given = F.when(is_name, F.regexp_extract(value, r"^[^ ]+ ([^ ]+) ", 1)).otherwise("")
    male = value.rlike(rf"^(?:{MALE})\.? ") | (value.rlike(rf"^(?:{NEUTRAL})\.? ") & ~F.lower(given).rlike("[aаяαη]$"))
    gender = F.when(male, "male").otherwise("female")
    script = F.when(given.rlike(r"\p{IsCyrillic}"), "cyrillic").when(given.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")

    def part(name: str, kind: Column, own: Column, before: Column) -> Column:
        return F.struct(
            F.concat(F.lit(name), value).alias("part"), kind.alias("kind"), _normal(kind, own).alias("core"),
            own.alias("own"), before.alias("before"),
        )

    last = F.when(is_name, F.regexp_extract(value, r"([^ ]+)$", 1)).otherwise(value)
    whole = part(WHOLE, F.col("kind"), last, F.when(given != "", " ").otherwise(address))
    return F.when(given != "", F.array(whole, part(GIVEN, F.concat_ws(" ", gender, script), given, address))).otherwise(F.array(whole))


def surrogate_table(cores: DataFrame, key: str) -> DataFrame:
    """Surrogates of distinct ``kind``, ``core``: none is used twice, and none is a real value of the table.

    A value whose surrogate is taken by a smaller one, or is real, draws again until none is left.
    """
    done = None
    open_rows = cores.select("kind", "core", F.lit(0).alias("attempt"))
    while True:
        drawn = open_rows.withColumn("made", surrogate(F.col("kind"), F.col("core"), key, F.col("attempt")))
        drawn = cut_lineage(drawn.withColumn("settled", F.lit(False)))
        both = drawn if done is None else drawn.union(done)
        best = both.groupBy("kind", "made").agg(F.min(F.struct(~F.col("settled"), "core"))["core"].alias("owner"))
        real = cores.select("kind", F.col("core").alias("made"), F.lit(True).alias("is_real"))
        judged = cut_lineage(
            drawn.join(best, ["kind", "made"]).join(real, ["kind", "made"], "left")
            .withColumn("good", (F.col("core") == F.col("owner")) & F.col("is_real").isNull())
        )
        won = judged.filter("good").select("kind", "core", "attempt", "made", F.lit(True).alias("settled"))
        done = won if done is None else done.union(won)
        open_rows = judged.filter("not good").select("kind", "core", (F.col("attempt") + 1).alias("attempt"))
        if open_rows.isEmpty():
            return done.select("kind", "core", "made")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text`` with surrogates in place of personal data, and ``n_replaced``.

    Finds e-mail and network addresses, bank accounts, cards, social security and phone numbers, and
    names after a form of address, which also gives the gender. A person found so is replaced wherever
    the same text gives the first or last name again. Every input row gives one row,
    repeated and null ids included. Null texts stay null; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(1))
    holds = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    private = cut_lineage(
        texts.filter(holds).withColumn("values", found).withColumn("row", F.xxhash64("id", "text"))
    )
    values = private.select("row", F.explode(F.array_distinct("values")).alias("value"))
    values = values.select("row", "value", _kind(F.col("value")).alias("kind"))
    values = cut_lineage(values.select("row", F.explode(_parts()).alias("found")).select("row", "found.*"))
    table = surrogate_table(values.select("kind", "core").distinct(), key)

    made = cut_lineage(values.join(table, ["kind", "core"]))
    new = F.concat("before", _written_as(F.col("kind"), F.col("own"), F.col("made"))).alias("new")
    swaps = made.groupBy("row").agg(F.map_from_entries(F.collect_set(F.struct("part", new))).alias("swaps"))
    # A word that is the first name of one person and the last name of another counts as a last name.
    people = made.filter((F.col("kind") == "name") | F.col("kind").contains(" ")).groupBy("row", "core")
    people = people.agg(F.min(F.struct(F.col("kind") != "name", "made"))["made"].alias("made"))
    people = people.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("core", "made"))).alias("people"))
    # The pieces between the values, each followed by the surrogate of the value after it.
    between = F.split("text", ANY, -1)
    swap = lambda part, v: F.col("swaps")[F.concat(F.lit(part), v)]
    after = F.concat(F.transform("values", lambda v: F.concat(F.coalesce(swap(GIVEN, v), F.lit("")), swap(WHOLE, v))), F.array(F.lit("")))
    word = rf"(?<![{_WORD}]){NAME_WORD}"

    def named(found: Column) -> Column:
        return F.col("people")[_plain_name(found)]

    def with_people(gap: Column) -> Column:
        """Replaces the names of people that were found elsewhere in the text."""
        words = F.regexp_extract_all(gap, F.lit(f"({word})"), F.lit(1))
        others = F.transform(words, lambda w: F.coalesce(_written_as(F.lit("name"), w, named(w)), w))
        pieces = F.zip_with(F.split(gap, word, -1), F.concat(others, F.array(F.lit(""))), lambda a, b: F.concat(a, b))
        return F.when(F.col("people").isNull(), gap).otherwise(F.array_join(pieces, ""))

    def mentions(gap: Column) -> Column:
        words = F.regexp_extract_all(gap, F.lit(f"({word})"), F.lit(1))
        return F.when(F.col("people").isNull(), 0).otherwise(F.size(F.filter(words, lambda w: named(w).isNotNull())))

    known = private.join(swaps, "row").join(people, "row", "left").withColumn("between", between)
    changed = known.select(
        "id",
        F.array_join(F.zip_with("between", after, lambda a, b: F.concat(with_people(a), b)), "").alias("text"),
        (F.size("values") + F.aggregate("between", F.lit(0), lambda n, gap: n + mentions(gap))).cast("long").alias("n_replaced"),
    )
    untouched = texts.filter(~holds).select("id", "text", F.lit(0).cast("long").alias("n_replaced"))
    return untouched.union(changed).select(F.col("id").alias(id_col), "text", "n_replaced")
