"""Replace personal data by made-up values of the same kind and form.

An entity gets one surrogate throughout the corpus, so mentions of it still
belong together, and two entities never share one.  Surrogates follow from a
secret key: the same key gives the same surrogates for the same corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.checkpoints import materialize

#: What counts as personal data.  Every pattern starts where no longer match could have
#: begun, so that a text is read once.
EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
#: Eight groups, or fewer around a double colon; the last may be written as an older address.
#: Without a digit it is more likely a name in program code.
LONG_ADDRESS = (
    r"(?<![\w:.])(?=[A-Fa-f:]*+\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)"
    r"(?:(?:\.\d{1,3}){3})?(?![\w:])"
)
#: 13 to 19 digits in the groups that cards print.
CARD = (
    r"(?<!\d)(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|[4-6]\d{3}([ -]?)\d{4}\2\d{4}\2\d{4}\2\d{1,3}"
    r"|3\d{3}([ -]?)\d{6}\3\d{4,5}|4\d{12})(?!\d)"
)
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: What may stand between digits of a phone number; an address after it is not part of it.
GAP = r"(?: (?!\d{1,3}(?:\.\d{1,3}){3}(?![\d.]))|[.()/-]){0,2}"
#: With a country code; with an area code in brackets; in groups of 3, 3 and 4; with a leading zero.
PHONE = (
    rf"\+(?:1(?:{GAP}\d){{7,10}}|[2-9](?:{GAP}\d){{7,12}})(?!\d)"
    r"|\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<![\w.,+-])(?:(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ .-]\d\d){4}|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,4})(?![\w-])"
)
ACCESS_KEY = r"(?<![A-Z0-9])AKIA[A-Z0-9]{16}(?![A-Z0-9])"
HEX_SECRET = r"(?<![A-Za-z0-9])[0-9a-f]{32,64}(?![A-Za-z0-9])"
#: The short look back comes first, as it fails at nearly every place.
PASSWORD = (
    r"""(?<=[=:][ "']{0,2})(?<=(?i:password|passwd|passwort|пароль)["']? ?[=:] ?["']?)"""
    r"""[^\s"'<>,;=:][^\s"'<>,;]{2,}[^\s"'<>,;.]"""
)
#: Keys of web services, by the marks that they start with, and signed web tokens.
TOKEN = (
    r"(?<![\w-])(?:gh[oprsu]_\w{20,}|github_pat_\w{20,}|glpat-[\w-]{20,}|[rs]k[-_][\w-]{20,}|xox[abeprs]-[\w-]{10,}"
    r"|AIza[\w-]{35}|eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]+)"
)
#: Country, check digits and up to 30 more in groups of four; all but the first group hold a digit.
BANK_ACCOUNT = (
    r"(?<![\w-])[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?(?!\w)"
)
DEVICE = r"(?=[0-9A-Fa-f]{2}[:-])(?<![\w:-])[0-9A-Fa-f]{2}(?:(?::[0-9A-Fa-f]{2}){5}|(?:-[0-9A-Fa-f]{2}){5})(?![\w:-])"
#: Passports, and dates in digits, count where the words before them say what they are.
PASSPORT = r"(?=[A-Z]{0,2}\d{6})(?<=(?i:passport)(?: (?i:number|no\.?))?(?: is|:)? ?)(?<!\w)[A-Z]{0,2}\d{6,9}(?!\w)"
BIRTH_DATE = (
    r"(?=\d{1,4}[./-]\d)(?<=(?i:born|birth|birthday|dob|geboren)(?: on| is| am|:)? ?)(?<!\d)"
    r"(?:\d{4}-\d\d-\d\d|\d{1,2}([./-])\d{1,2}\4\d{4})(?!\d)"
)
#: Number and name of a street; the word for its kind stays.
STREET = (
    r"(?<![\w.,-])\d{1,5}[a-z]? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"
    r"(?= (?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Terrace)(?!\w))"
)
ENTITY = "|".join([
    EMAIL, rf"(?=[\d(+])(?:{ADDRESS}|{CARD}|{SOCIAL}|{BIRTH_DATE}|{STREET}|{PHONE})", DEVICE, LONG_ADDRESS, ACCESS_KEY,
    rf"(?=[A-Z\d])(?:{BANK_ACCOUNT}|{PASSPORT})", rf"(?=[Aegrsx])(?:{TOKEN})", HEX_SECRET, PASSWORD,
])

#: Given names that keep their gender: each is replaced by another of its row.
GIVEN_NAMES = (
    ("Anna", "Clara", "Emma", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("Adam", "Daniel", "Emil", "Jonas", "Lucas", "Martin", "Oscar", "Paul"),
    ("Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"),
    ("Антон", "Борис", "Иван", "Олег", "Павел", "Пётр"),
)

#: Forms of address that a name follows.
TITLES = (
    "Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Sir|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа|Доктор"
)
#: Words with a capital that may follow a name without belonging to it.
NO_NAMES = (
    "The|An|And|But|Or|If|In|On|At|As|To|Of|For|From|By|With|He|She|It|We|You|They|This|That|His|Her|Is|Was|Has"
    "|Der|Die|Das|Und|Er|Sie|Es|Le|Les|Et|Il|Elle|El|Los|Las|Он|Она|Они|Это|На|По|Но|И|В"
)
NAME_PART = rf"(?!(?:{NO_NAMES}|I)(?![\p{{L}}'’.]))\p{{Lu}}[\p{{L}}'’]*+"
PARTICLES = "(?:(?:van|von|der|den|de|la|del|di|da|du|bin|al|el) ){0,2}"
#: What people say before their names, and what only people do; names of two or three parts stand next to it.
BEFORE_NAMES = "(?i:my name is|i am|i'm|signed by|signed|sincerely,|regards,|patient|employee|customer|tenant)"
AFTER_NAMES = (
    "lives|lived|was born|is married|married|died|graduated|phoned|emailed|e-mailed|retired|works as|worked as"
    r"|and (?:his|her) |\(born|, aged \d|, \d\d,"
)
FULL_NAME = rf"{NAME_PART}(?:[ -]{PARTICLES}{NAME_PART}){{1,2}}"
IN_CONTEXT = rf"(?={FULL_NAME})(?:(?<={BEFORE_NAMES}\s)|(?={FULL_NAME} ?(?:{AFTER_NAMES})))"
#: A name of up to four parts: after a title, from a listed given name on, or told by the words around it.
NAME = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{TITLES})(?:\.\s?|\s)|(?=(?:{'|'.join(n for row in GIVEN_NAMES for n in row)})(?!\p{{L}}))|{IN_CONTEXT})"
    rf"({PARTICLES}{NAME_PART}(?:(?:(?<=(?<!\p{{L}})\p{{Lu}})\.)?[ -]{PARTICLES}{NAME_PART}){{0,3}})"
)
#: One word of a name, wherever it stands.
WORD = r"\p{Lu}(?<!\p{L}\p{Lu})\p{L}++"
MENTION = f"{ENTITY}|{WORD}"

#: Characters that stand in for each other.
CLASSES = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоу", "бвгдзклмнпрст", "АЕИОУ", "БВГДЗКЛМНПРСТ",
)


def _number(i: Column | int, below: Column | int) -> Column:
    """A number from 0 that follows from the entity's digest and a position."""
    return F.pmod(F.xxhash64("digest", F.lit(i) if isinstance(i, int) else i), F.lit(below)).cast("int")


def _pick(letters: str, i: Column) -> Column:
    return F.substring(F.lit(letters), _number(i, len(letters)) + 1, F.lit(1))


def _same_form(value: Column, classes: tuple[str, ...] = CLASSES) -> Column:
    """Replace each character by one of its class; others stay."""

    def other(c: Column, i: Column) -> Column:
        out = c
        for letters in classes:
            out = F.when(F.instr(F.lit(letters), c) > 0, _pick(letters, i)).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _surrogate() -> Column:
    """The surrogate for columns value, digest and attempt."""
    value = F.col("value")
    # Short values have few others of their form, so later attempts get longer.
    more = F.when(F.col("attempt") > 2, F.col("attempt").cast("string")).otherwise("")
    local = F.concat(_same_form(F.substring_index(value, "@", 1)), more)
    address = F.concat_ws(".", *[(_number(i, 254) + 1).cast("string") for i in range(4)])
    hexadecimal = _same_form(value, ("0123456789abcdef",))

    def date_part(part: Column, i: Column) -> Column:
        year = (_number(i, 70) + 1935).cast("string")
        # Day and month may stand in either order.
        return F.when(F.length(part) == 4, year).otherwise(F.lpad((_number(i, 12) + 1).cast("string"), 2, "0"))

    mark = F.regexp_extract(value, r"\D", 0)
    date = F.array_join(F.transform(F.regexp_extract_all(value, F.lit(r"\d+"), F.lit(0)), date_part), "\n")
    result = F.when(value.rlike(f"^(?:{EMAIL})$"), F.concat(
        local, F.lit("@mail"), _number(0, 1000).cast("string"), F.lit(".example.com")
    ))
    result = result.when(value.rlike(r"^\d+(?:\.\d+){3}$"), address)
    result = result.when(value.rlike(f"^(?:{LONG_ADDRESS})$"), F.concat_ws(
        ":", F.lit("2001:db8"), *[F.substring("digest", 4 * i + 1, 4) for i in range(6)]
    ))
    result = result.when(value.rlike(r"^(?:\d{4}-\d\d-\d\d|\d{1,2}([./-])\d{1,2}\1\d{4})$"), F.replace(date, F.lit("\n"), mark))
    result = result.when(value.rlike(f"^(?:{DEVICE})$"), _same_form(value, ("0123456789", "abcdef", "ABCDEF")))
    # Marks of keys and countries of accounts stay.
    kept = r"^(?:gh[oprsu]_|github_pat_|glpat-|[rs]k[-_]|xox[abeprs]-|AIza|eyJ|[A-Z]{2}(?=\d\d ?[A-Z0-9]{4} ?[A-Z0-9]{4}))"
    result = result.when(value.rlike(f"^(?:{TOKEN}|{BANK_ACCOUNT})$"), F.concat(
        F.regexp_extract(value, kept, 0), _same_form(F.regexp_replace(value, kept, "")), more
    ))
    country = r"^\+(?:\d{1,3}(?!\d)|\d)"
    result = result.when(value.rlike(r"^\+\d"), F.concat(
        F.regexp_extract(value, country, 0), _same_form(F.regexp_replace(value, country, ""))
    ))
    result = result.when(value.rlike("^AKIA"), F.concat(
        F.lit("AKIA"), _same_form(F.substring(value, 5, 16), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",))
    ))
    result = result.when(value.rlike("^(?=.*[0-9])[0-9a-f]{17,}$"), hexadecimal)
    for names in GIVEN_NAMES:
        row = F.array(*[F.lit(n) for n in names])
        # The same step for the whole row, so that its names stay distinct.
        step = F.pmod(F.xxhash64("secret", F.lit(names[0])), F.lit(len(names) - 1)) + 1
        at = F.pmod(F.array_position(row, value) - 1 + step, F.lit(len(names))).cast("int")
        result = result.when(value.isin(*names), F.get(row, at))
    # The last vowel tells the gender of many names.
    end = F.regexp_extract(value, "[aeiouаеиоуя]$", 0)
    alike = F.concat(_same_form(F.regexp_replace(value, "[aeiouаеиоуя]$", "")), end)
    name = F.concat(alike, F.when(F.col("attempt") > 2, _same_form(F.lower(value))).otherwise(""))
    return result.otherwise(F.when(value.rlike(r"^\p{L}+$"), name).otherwise(F.concat(_same_form(value), more)))


def surrogates(values: DataFrame, secret: str) -> DataFrame:
    """(value, surrogate) for distinct values, with all surrogates distinct and none a real value.

    Where two values get the same surrogate, or one gets a real value, all but
    the first try again.
    """
    given = [F.lit(n) for names in GIVEN_NAMES for n in names]
    first = Window.partitionBy("surrogate").orderBy("attempt", "value")
    tried = values.select("value", F.lit(0).alias("attempt"))
    real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        made = (
            tried.withColumn("secret", F.lit(secret))
            .withColumn("digest", F.sha2(F.concat_ws("\n", "secret", "attempt", "value"), 256))
            .withColumn("surrogate", _surrogate())
            .join(real, "surrogate", "left")
            .withColumn("again", (F.row_number().over(first) > 1)
                        | (F.col("real").isNotNull() & ~F.col("value").isin(*given)))
        )
        checked = materialize(made.select("value", "attempt", "surrogate", "again"))
        if checked.where("again").isEmpty():
            return checked.select("value", "surrogate")
        tried = checked.select("value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``.

    Other columns and texts without personal data stay as they are, null and
    empty texts included.  Repeated rows get equal results.
    """
    names = F.regexp_extract_all(
        F.array_join(F.regexp_extract_all("text", F.lit(NAME), F.lit(1)), " "), F.lit(WORD), F.lit(0)
    )
    entities = F.array_union(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)), names)
    found = materialize(
        docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), entities.alias("found"))
        .where(F.size("found") > 0)
    )
    mentions = found.dropDuplicates(["_id", "_text"]).select("_id", "_text", F.explode("found").alias("value"))
    known = surrogates(mentions.select("value").distinct(), secret)
    by_text = mentions.join(known, "value").groupBy("_id", "_text").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_new"))
    joined = docs.withColumn("_hash", F.xxhash64("text")).join(
        by_text, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")), "left"
    ).withColumn("_found", F.when(F.col("_new").isNotNull(), F.regexp_extract_all("text", F.lit(MENTION), F.lit(0))))
    # A found name is replaced wherever it stands in the text; other words with a capital stay.
    new = F.transform("_found", lambda value: F.coalesce(F.try_element_at("_new", value), value))
    replaced = F.array_join(F.zip_with(
        F.split("text", MENTION, -1), F.concat(new, F.array(F.lit(""))), lambda kept, mention: F.concat(kept, mention)
    ), "")
    text = F.when(F.col("_new").isNotNull(), replaced).otherwise(F.col("text"))
    n_replaced = F.size(F.filter("_found", lambda value: F.map_contains_key("_new", value)))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.when(F.col("_new").isNotNull(), n_replaced).otherwise(0).alias("n_replaced"),
    )
