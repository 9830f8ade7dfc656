"""Replace personal data with keyed surrogates of the same kind and format.

Found are e-mail addresses, phone, card and social security numbers, IP
addresses, and names after a title, with all other mentions of such a name in the
same document. A full name that a title introduces anywhere is known in all documents. Each gets a surrogate that follows from a secret and the original
alone, so one person keeps one surrogate in all documents. A phone number keeps its country code and punctuation, a card number
its first digit and whether its check digit is right, a name its script and
gender.

Before anything is replaced, the surrogates of all distinct originals are
checked: none may belong to two originals, and none may itself occur in the
corpus. Those that do are drawn again, with a higher number of tries. All of it
is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.texts import identity, small
from tablelearn.sources.workspace import materialize

FEMALE = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Signora|Госпожа|Κυρία"
MALE = "Mr|Herr|Señor|Sr|Monsieur|Signor|Господин|Κύριος"
ACADEMIC = "Dr|Prof|Doctor|Professor"
# One title, and academic ones after it.
TITLE = rf"(?:{FEMALE}|{MALE}|{ACADEMIC})\.?(?: (?:{ACADEMIC})\.?)*+ "
# Words that begin a sentence rather than go on with a name.
NOT_NAMES = ("A|An|And|As|At|But|By|For|From|He|His|Her|I|If|In|It|Its|No|Not|Of|On|Or|Our|She|So|That|The|Their|Then|There|These|They|This|To|We|What|When|Who|Yes|You"
             "|Aber|Auch|Da|Das|Dann|Den|Der|Die|Dies|Ein|Eine|Er|Es|Heute|Ich|Im|Ihr|Mit|Nach|Seine?|Sie|Und|Wenn|Wir"
             "|Al|Cuando|Después|El|Ella|Ellos|En|Es|Esta|Este|Los|Las|No|Pero|Se|Su|Un|Una|Y|Cette|Ce|Dans|Elle|Et|Il|Ils|Je|Les?|Mais|Nous|On|Puis|Une|Vous")
LOCAL = r"\p{L}\p{N}_.+%-"
# A word of a name: Anna, McDonald, O'Brien, but not the s of a genitive.
WORD = r"\p{Lu}(?=[\p{Lu}'’]*\p{Ll})(?:[\p{L}\p{M}]|['’](?!s(?!\p{L}))(?=\p{L}))++"
PARTS = rf"(?:\p{{Lu}}\. ?)*+(?:(?:von|van|vom|zu|zur|der|den|ten|de|del|della|di|da|dos|du|la|las|los|le|y|bin|al|el) |[dl]['’])*+{WORD}(?:-{WORD})*+"
# Capitalised words that stand side by side, after a title or not. Those that begin a sentence don't count.
SIDE_BY_SIDE = (rf"(?<![\p{{L}}\p{{M}}\p{{N}}'’-])(?!(?:{NOT_NAMES})(?![\p{{L}}\p{{M}}'’-]))(?:{TITLE})?+{WORD}"
                rf"(?:(?: (?:von|van|de|del|della|di|da|dos|du|la|las|los|le|y|bin|al|el))*+[ -]{WORD})*+")
PATTERNS = {
    "email": rf"(?<![{LOCAL}])[{LOCAL}]++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++)+",
    "name": rf"(?<!\p{{L}}){TITLE}{PARTS}(?: (?!(?:{NOT_NAMES})(?![\p{{L}}\p{{M}}'’-])){PARTS})*+",
    # Sections and versions have such numbers, too.
    "ip": r"(?=\d)(?<![\d.]|(?:[Ss]ection|[Cc]hapter|[Vv]ersion|[Rr]elease|[Aa]bschnitt|[Kk]apitel|[Ss]ección|[Cc]apítulo|[Cc]hapitre|§|[Vv]) ?)"
          r"(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
             r"|(?<!\d)0\d(?:[ .-]\d{2}){4}(?!\d)|(?<!\d)0\d{2,4}[ /-]\d{5,8}(?!\d)",
    # No card number begins with 0 or 1, as times in milliseconds or microseconds do.
    "card": r"(?<!\d)(?![01]\d{12})(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}|\d{13,15}|\d{17,19})(?!\d)",
    "ssn": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
}
ENTITY = "|".join(PATTERNS[k] for k in ("email", "name", "ip", "card", "phone", "ssn"))
# What a text must hold to be searched for names, and for anything else.
TITLED = rf"{TITLE}\p{{L}}"
HINT = r"[@\d]"

SYLLABLES = ("ba", "de", "ki", "lo", "ma", "ne", "ri", "so", "ta", "ve", "li", "mo", "na", "re", "si", "to")
LATIN, CYRILLIC, GREEK = "abdeiklmnorstuv", "абдеиклмнорстув", "αβδεικλμνορστυφ"


def _hex(secret: str, atom: Column, tries: Column) -> Column:
    """64 hexadecimal digits that only the secret's holder can make."""
    inner = F.sha2(F.concat(F.lit(f"{secret}|"), atom), 256)
    return F.sha2(F.concat(F.lit(f"{secret}|"), tries.cast("string"), F.lit("|"), inner), 256)


def _digit(h: Column, i: Column) -> Column:
    return F.translate(F.substring(h, i % 64 + 1, F.lit(1)), "abcdef", "258036")


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _is_digit(c: Column) -> Column:
    return c.between("0", "9")


def _check_sum(number: Column) -> Column:
    """Luhn sum of a number's digits, modulo 10; 0 for valid card numbers."""
    digits = _characters(F.reverse(F.regexp_replace(number, r"\D", "")))
    doubled = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10


def _number(value: Column, h: Column) -> Column:
    """Digits for digits. A country code or a first 0 stays; no other group of a phone number starts with 0 or 1."""
    code = F.length(F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-])|0(?=\d))", 0))
    return F.array_join(F.transform(_characters(value), lambda c, i: F.when(~_is_digit(c) | (i < code), c).when(
        F.substring(value, i, F.lit(1)).rlike(r"^\D?$"), F.translate(_digit(h, i), "01", "37")).otherwise(_digit(h, i))), "")


def _card(value: Column, h: Column) -> Column:
    """A card number with the same first digit, grouping and Luhn sum."""
    body = F.concat(F.substring(value, 1, 1), F.expr("''"), F.array_join(F.transform(
        F.slice(_characters(value), F.lit(2), F.length(value) - 2), lambda c, i: F.when(_is_digit(c), _digit(h, i)).otherwise(c)), ""))
    return F.concat(body, F.pmod(_check_sum(value) - _check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))


def _address(h: Column) -> Column:
    octet = lambda i: F.conv(F.substring(h, i, 2), 16, 10)
    return F.concat_ws(".", F.pmod(octet(1).cast("int"), F.lit(223)) + 1, octet(3), octet(5), octet(7))


def _script(word: Column, latin: Column) -> Column:
    return (F.when(word.rlike(r"\p{IsCyrillic}"), F.translate(latin, LATIN, CYRILLIC))
            .when(word.rlike(r"\p{IsGreek}"), F.translate(latin, LATIN, GREEK)).otherwise(latin))


def _email(value: Column, h: Column) -> Column:
    """Letters for letters of the same script and case, digits for digits, at a domain that is reserved for examples."""
    letter = lambda i: F.translate(F.substring(h, i % 64 + 1, F.lit(1)), "0123456789abcdef", "abdeiklmnorstuva")

    def other(c: Column, i: Column) -> Column:
        new = _script(c, letter(i))
        return F.when(_is_digit(c), _digit(h, i)).when(c.rlike(r"\p{Lu}"), F.upper(new)).when(c.rlike(r"\p{L}"), new).otherwise(c)

    end = F.regexp_extract(value, r"\.(com|org|net)$", 1)
    return F.concat(F.array_join(F.transform(_characters(F.substring_index(value, "@", 1)), other), ""), F.lit("@mail"),
                    F.conv(F.substring(h, 60, 5), 16, 10), F.lit(".example."), F.when(end != "", end).otherwise("com"))


def _name(word: Column, h: Column, tries: Column, ending: Column) -> Column:
    """A made-up name in the word's script; more tries make it longer, so that one is free at last."""
    made = F.array_join(F.transform(F.sequence(F.lit(1), tries + 3), lambda i: F.element_at(
        F.array(*map(F.lit, SYLLABLES)), F.conv(F.substring(h, i, F.lit(1)), 16, 10).cast("int") + 1)), "")
    return F.initcap(_script(word, F.concat(made, ending)))


def _title(entity: Column) -> Column:
    return F.regexp_extract(entity, rf"^{TITLE}(?=[^@]*$)", 0)


def _untitled(entity: str | Column) -> Column:
    entity = F.col(entity) if isinstance(entity, str) else entity
    return F.substring(entity, F.length(_title(entity)) + 1, F.length(entity))


def _words(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(WORD), F.lit(0))


def _later_words(entity: str) -> Column:
    """The words of a titled name but for the first."""
    words = _words(_untitled(entity))
    return F.slice(words, F.lit(2), F.size(words))


def _name_atoms(entity: Column) -> Column:
    """The words of a name after a title, marked as surname (s), female or male given name (f, m)."""
    words = _words(_untitled(entity))
    given = F.when(entity.rlike(rf"^(?:{FEMALE})\b"), F.lit("f:")).when(entity.rlike(rf"^(?:{ACADEMIC})\b"), F.lit("s:")).otherwise(F.lit("m:"))
    surnames = F.size(_words(F.substring_index(entity, " ", -1)))
    return F.transform(words, lambda w, i: F.concat(F.when(i < F.size(words) - surnames, given).otherwise(F.lit("s:")), w))


def _is_name(entity: Column) -> Column:
    return entity.rlike(r"^\p{L}[^@]*$")


def _without_ordinary(titled: DataFrame, mentions: DataFrame) -> DataFrame:
    """`titled` (_key, _hash, entity) with `name`: the entity up to the first word that isn't part of a name.

    In "Herr Schmidt Angst", the last word is ordinary if more documents hold it by
    itself only, with no title or other capitalised word beside it, than after a
    titled name. The first word after a title always belongs to the name.
    """
    later = titled.select("_key", "_hash", "entity", F.explode(_later_words("entity")).alias("word"))
    named = later.select("_key", "_hash", "word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("named"))
    alone = (mentions.groupBy("_key", "_hash", "word").agg(F.min("alone").alias("alone")).filter("alone")
             .groupBy("word").agg(F.count(F.lit(1)).alias("plain")))
    ordinary = named.join(alone, "word").filter("plain > named").select("word")
    ends = later.select("entity", "word").distinct().join(ordinary, "word").groupBy("entity").agg(F.array_join(F.collect_set("word"), "|").alias("ends"))
    whole = F.concat(F.lit(rf"^({TITLE}{PARTS}.*?)(?: \p{{Ll}}+)* (?:"), F.col("ends"), F.lit(r")(?![\p{L}\p{M}'’]).*$"))
    return titled.join(ends, "entity", "left").select(
        "_key", "_hash", F.when(F.col("ends").isNull(), F.col("entity")).otherwise(F.regexp_replace("entity", whole, F.lit("$1"))).alias("name"))


def _with_names(rows: DataFrame, text: str) -> DataFrame:
    """`rows` with _names, the atoms of all names that a document's titles introduce, or other documents' titles if it holds the full name."""
    found = F.regexp_extract_all(F.when(F.col(text).rlike(TITLED), F.col(text)), F.lit(PATTERNS["name"]), F.lit(0))
    titled = materialize(rows.select("_key", "_hash", F.explode_outer(found).alias("entity")).filter("entity IS NOT NULL").distinct(), "titled-names")
    if titled.isEmpty():
        return rows.withColumn("_names", F.array().cast("array<string>"))
    # Where any document holds a word that follows another one in a titled name.
    later = materialize(titled.select(F.explode(_later_words("entity")).alias("word")).distinct(), "name-words")
    groups = F.transform(F.regexp_extract_all(F.col(text), F.lit(SIDE_BY_SIDE), F.lit(0)), _words)
    placed = F.flatten(F.transform(groups, lambda g: F.zip_with(g, F.concat(F.array(F.lit(None).cast("string")), g), lambda w, before: F.struct(
        w.alias("word"), before.alias("before"), (F.size(g) == 1).alias("alone")))))
    mentions = materialize(rows.select("_key", "_hash", F.explode_outer(placed).alias("m")).select("_key", "_hash", "m.*")
                           .join(small(later), "word", "left_semi").distinct(), "name-mentions")
    names = materialize(_without_ordinary(titled, mentions).withColumn("atoms", _name_atoms(F.col("name"))), "known-names")
    last = lambda i: F.substring(F.element_at("atoms", i), 3, 1_000_000)
    # Titles may give one full name several readings; the one that tells the gender comes first.
    full = materialize(names.filter(F.size("atoms") > 1).groupBy(last(-2).alias("before"), last(-1).alias("word")).agg(F.min("atoms").alias("atoms")), "full-names")
    elsewhere = mentions.join(small(full), ["before", "word"]).select("_key", "_hash", "atoms")
    known = names.select("_key", "_hash", "atoms").union(elsewhere).groupBy("_key", "_hash").agg(F.array_distinct(F.flatten(F.collect_set("atoms"))).alias("_names"))
    return rows.join(materialize(known, "names-by-document"), ["_key", "_hash"], "left").withColumn(
        "_names", F.coalesce("_names", F.array().cast("array<string>")))


def _with_entities(rows: DataFrame, text: str) -> DataFrame:
    """`rows`, which have _names, with _entities, all that gets surrogates, and the _pattern that finds these."""
    # Longer names come first, where one begins like another.
    known = F.array_join(F.sort_array(F.transform("_names", lambda a: F.substring(a, 3, 1_000_000)), asc=False), "|")
    rows = rows.withColumn("_pattern", F.when(F.size("_names") == 0, F.lit(ENTITY)).otherwise(
        F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{M}\p{N}])(?:"), known, F.lit(r")(?![\p{L}\p{M}\p{N}])"))))
    return rows.withColumn("_entities", F.regexp_extract_all(F.when((F.size("_names") > 0) | F.col(text).rlike(HINT), F.col(text)), F.col("_pattern"), F.lit(0)))


def _filled(text: Column, pattern: Column, found: Column) -> Column:
    """The text with what is found in place of the pattern's matches."""
    return F.array_join(F.zip_with(F.split(text, pattern, -1), found, lambda p, s: F.concat(p, F.coalesce(s, F.lit("")))), "")


def _surrogate(secret: str, atom: Column, tries: Column) -> Column:
    h, value, kind = _hex(secret, atom, tries), F.substring(atom, 3, 1_000_000), F.substring(atom, 1, 1)
    ending = F.when(kind == "f", F.lit("na")).when(kind == "m", F.lit("n")).otherwise(F.lit("ik"))
    return (F.when(kind != "=", _name(value, h, tries, ending)).when(value.contains("@"), _email(value, h))
            .when(value.rlike(rf"^(?:{PATTERNS['ip']})$"), _address(h)).when(value.rlike(rf"^(?:{PATTERNS['card']})$"), _card(value, h))
            .otherwise(_number(value, h)))


def more_tries(atoms: DataFrame, secret: str) -> DataFrame:
    """(atom, tries) of the originals whose first surrogate is taken, from a table of distinct ones (atom).

    A surrogate goes to the original that settled on it first. Names are
    compared by the name alone, as a reader would.
    """
    tried = materialize(atoms.select("atom", F.lit(0).alias("tries")), "surrogate-tries")
    originals = atoms.select(F.substring("atom", 3, 1_000_000).alias("surrogate")).distinct().withColumn("taken", F.lit(True))
    while True:
        drawn = tried.withColumn("surrogate", _surrogate(secret, F.col("atom"), F.col("tries")))
        owners = drawn.groupBy("surrogate").agg(F.min(F.struct("tries", "atom")).alias("owner"), F.count(F.lit(1)).alias("n"))
        clashes = owners.join(originals, "surrogate", "left").filter("n > 1 OR taken")
        again = materialize(drawn.join(clashes, "surrogate").filter("taken OR atom <> owner.atom").select("atom", F.lit(1).alias("more")), "surrogate-clashes")
        if again.isEmpty():
            return tried.filter("tries > 0")
        tried = materialize(tried.join(again, "atom", "left").select("atom", (F.col("tries") + F.coalesce("more", F.lit(0))).alias("tries")), "surrogate-tries")


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with surrogates in `text`, and n_replaced (long). Null and empty texts stay as they are."""
    rows = _with_entities(_with_names(identity(docs, key, text), text), text)
    others = F.transform(F.filter(F.coalesce("_entities", F.array().cast("array<string>")), lambda e: ~_is_name(e)), lambda e: F.concat(F.lit("=:"), e))
    found = materialize(rows.select("_key", "_hash", F.explode(F.concat("_names", others)).alias("atom")), "personal-data")
    tries = more_tries(found.select("atom").distinct(), secret)
    # Documents that hold such an original carry its number of tries; all other surrogates follow from the text.
    own = (found.join(tries, "atom").distinct().groupBy("_key", "_hash")
           .agg(F.map_from_entries(F.collect_list(F.struct("atom", "tries"))).alias("_tries")))
    rows = rows.withColumn("_tries", F.lit(None).cast("map<string,int>")) if tries.isEmpty() else rows.join(materialize(own, "more-tries"), ["_key", "_hash"], "left")
    new = lambda atom: _surrogate(secret, atom, F.coalesce(F.element_at("_tries", atom), F.lit(0)))
    # A word that is a surname and a given name in one document has one surrogate there, the surname's.
    renamed = F.transform("_names", lambda a: F.struct(F.substring(a, 3, 1_000_000).alias("word"), F.substring(a, 1, 1).alias("kind"), new(a).alias("new")))
    rows = rows.withColumn("_renamed", renamed)
    renamed_word = lambda w: F.array_max(F.transform(F.filter("_renamed", lambda r: r["word"] == w), lambda r: F.struct(r["kind"], r["new"])))["new"]

    def replaced(e: Column) -> Column:
        # An ordinary word after a name has no surrogate and stays.
        new_words = F.transform(_words(_untitled(e)), lambda w: F.coalesce(renamed_word(w), w))
        return F.when(_is_name(e), F.concat(_title(e), _filled(_untitled(e), F.lit(WORD), new_words))).otherwise(new(F.concat(F.lit("=:"), e)))

    results = {text: F.when(F.size("_entities") > 0, _filled(F.col(text), F.col("_pattern"), F.transform("_entities", replaced))).otherwise(F.col(text)),
               "n_replaced": F.coalesce(F.size("_entities"), F.lit(0)).cast("long")}
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns if c not in results], *[c.alias(name) for name, c in results.items()])
