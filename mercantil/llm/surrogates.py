"""Replacing personal data and secrets by surrogates that keep type, format and identity.

Every distinct entity gets one surrogate, drawn with a secret key, so all its
mentions stay mentions of one entity.  Two entities never share a surrogate, and no
surrogate is itself an entity of the corpus: draws that collide are repeated.
Given and family names have surrogates of their own, so a person who is named in
full, by surname or with another title stays one person.  A full name that a title
shows anywhere in the corpus is found in all texts, with or without a title.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import checkpointed, corpus_table

#: Forms of address before a name, by the gender they tell; "" for either.
TITLES = {
    "m": ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Don", "господин"),
    "f": ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Doña", "госпожа"),
    "": ("Dr", "Prof"),
}
#: Given names by gender and script, and family names by script.
GIVEN = {
    ("m", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Marco Noel Oscar Paul Ruben Simon Tomas Victor".split(),
    ("f", "latin"): "Ada Bella Clara Diana Elena Flora Greta Helena Irene Julia Laura Maria Nora Olivia Paula Rosa Sofia Vera".split(),
    ("m", "cyrillic"): "Андрей Борис Виктор Глеб Денис Егор Иван Кирилл Леонид Максим Олег Павел".split(),
    ("f", "cyrillic"): "Алла Вера Галина Дарья Елена Зоя Инна Ксения Лариса Мария Нина Ольга".split(),
}
FAMILY = {
    "latin": "Abel Berger Costa Duval Engel Ferrer Garner Holt Iversen Jansen Keller Lambert Moreno Navarro Olsen Prior Quint "
             "Rossi Santos Turner Urban Vidal Weber Yates Zeller".split(),
    "cyrillic": "Абрамов Белов Волков Громов Дубов Ершов Жуков Зимин Исаев Крылов Лосев Морозов".split(),
}
#: Consonants and vowels of made-up names.
SYLLABLE = {"latin": ("bdfgklmnprstvz", "aeiou"), "cyrillic": ("бвгдзклмнпрст", "аеиоу")}
#: So many attempts keep the length of numbers and secrets; each later one adds a digit.
SAME_LENGTH = 4
_TITLE = "|".join(t for group in TITLES.values() for t in group)
_SECRET = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?[ \t]{0,8}"
_DAY_MONTH = r"[0-3]?[0-9]"
_HEX = "[0-9A-Fa-f]{1,4}"
_NAME = r"[^\W\d_a-zа-яß-öø-ÿ][^\W\d_]+"
#: Words that may follow a name in a headline, where they have a capital too.
_NO_NAME = r"(?!(?:The|An|And|Or|But|Is|Are|Was|Were|Has|Had|In|On|At|To|Of|For|From|With|By|As|He|She|His|Her|It|Who|Said|Says)\b)"
#: What is looked for, in this order where several would match; group 1, if there is one, is the part to replace.
PATTERNS = {
    "secret": _SECRET + r"[=:][ \t]*[\"']?([^\s\"']{8,})",
    "key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?![\w]|\.[0-9])",
    "ip_v6": rf"(?<![\w:])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[0-9A-Fa-f]{{0,3}}[0-9])(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "birth": r"\b(?i:born|birth|dob|geboren|geburtsdatum|nacid[oa]|nacimiento)\b[^\w\n]{0,3}(?:(?:on|am|el|date)\b[^\w\n]{0,3})?"
             rf"((?:19|20)[0-9]{{2}}-{_DAY_MONTH}-{_DAY_MONTH}|{_DAY_MONTH}(?P<dot>[./-]){_DAY_MONTH}(?P=dot)(?:19|20)[0-9]{{2}})(?!\w)",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "card": r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![\w]|[.-][0-9])"
             r"|(?<![\w.])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?|[0-9]{1,4}[ .-])?[0-9]{6,12}(?![\w]|[.-][0-9])",
    "person": rf"\b(?:{_TITLE})\.?[ ]({_NAME}(?:[ ]{_NO_NAME}{_NAME})?)",
}
#: Addresses are looked for outward from the @, so that a long text without spaces is searched only once.
_DOMAIN = re.compile(r"@[\w-]{1,63}(?:\.[\w-]{1,63})*\.[^\W\d_]{2,63}")
_LOCAL_PART = re.compile(r"[\w.+%-]*")
LOCAL_CHARS = 64
_NAME_WORD = re.compile(rf"\b{_NAME}\b")
_FINDER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_PART = {kind: _FINDER.groupindex[kind] + 1 for kind in ("secret", "birth", "person")}
#: Two words that may be a full name, the same words that _NAME finds; for Spark.
_SPARK_NAME = r"[\p{L}&&[^a-zа-яß-öø-ÿ]]\p{L}+"
FULL_NAME = rf"(?<![\p{{L}}\p{{N}}_])(?=({_SPARK_NAME} {_SPARK_NAME}))"
#: Whatever PATTERNS match has one of these; texts without them needn't be searched.  Each begins with a rare character.
CUE = "|".join((
    "@", ":[0-9A-Fa-f]{0,4}:", "A[KS]IA[0-9A-Z]{16}", r"[0-9](?:[0-9]{2}|\.[0-9]{1,3}\.[0-9]|[ -][0-9])", rf"[=:](?<={_SECRET}[=:])",
    f"[{''.join(sorted({t[0] for t in _TITLE.split('|')}))}](?:{'|'.join(sorted({t[1:] for t in _TITLE.split('|')}))})\\.?[ ]"))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Where e-mail addresses begin and end."""
    for match in _DOMAIN.finditer(text):
        before = text[max(0, match.start() - LOCAL_CHARS):match.start()]
        if local := _LOCAL_PART.match(before[::-1]).end():
            yield match.start() - local, match.end()


def _found(text: str) -> Iterator[tuple[str, re.Match | None, tuple[int, int]]]:
    """(kind, match, place) of what PATTERNS and addresses show, the leftmost first and none overlapping."""
    match = _FINDER.search(text)
    for start, end in _addresses(text):
        while match and match.start() < start:
            yield _kind(match), match, match.span()
            match = _FINDER.search(text, at := match.end())
            start = max(start, at)
        if start < end:
            yield "email", None, (start, end)
            match = match and (match if match.start() >= end else _FINDER.search(text, end))
    while match:
        yield _kind(match), match, match.span()
        match = _FINDER.search(text, match.end())


def _kind(match: re.Match) -> str:
    return match.lastgroup if match.lastgroup in PATTERNS else next(k for k in PATTERNS if match[k])


def entities(text: str, known: dict[str, str] | None = None) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each entity in order; mentions of one entity have equal values.

    Each word of a name is an entity.  Once a title has shown a name, its words
    are found in the whole text, as are the words of ``known``, which gives their kinds.
    """
    matches = list(_found(text))
    names = (known or {}) | _name_words(text, [m for kind, m, _ in matches if kind == "person"])
    at = 0
    for kind, match, place in matches:
        if kind == "person":
            continue
        start, end = match.span(_PART.get(kind, 0)) if match else place
        yield from _named(text, at, place[0], names)
        at = place[1]
        found = text[start:end]
        if kind in ("email", "ip_v6"):
            yield start, end, kind, found.lower()
        elif kind in ("secret", "key", "ip", "birth"):
            yield start, end, kind, found
        else:
            yield start, end, kind, re.sub(r"[^0-9A-Za-z]", "", found)
    yield from _named(text, at, len(text), names)


def _name_words(text: str, persons: list[re.Match]) -> dict[str, str]:
    """The kind of each word in the names that follow a title; any title that tells a given name's gender counts."""
    given, family = {}, set()
    for match in persons:
        start, end = match.span(_PART["person"])
        title = text[match.start():start].strip(" .")
        *first, last = text[start:end].split(" ")
        family.add(last.capitalize())
        for word in first:
            given[word.capitalize()] = given.get(word.capitalize()) or next(g for g, titles in TITLES.items() if title in titles)
    return dict.fromkeys(family, "name_family") | {word: f"name_{gender}" for word, gender in given.items()}


def _named(text: str, start: int, end: int, names: dict[str, str]) -> Iterator[tuple[int, int, str, str]]:
    if names:
        for match in _NAME_WORD.finditer(text, start, end):
            word = match[0].capitalize()
            if word in names:
                yield *match.span(), names[word], word


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Another value of the same kind and script, the same for equal arguments.

    Every attempt has more surrogates to choose from than the one before, so
    there are always enough, however many values look alike.
    """
    seed = hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha512)
    stream = hashlib.shake_256(seed).digest(2 * (len(value) + 4 * attempt + 16))
    pick = lambda options, i: options[int.from_bytes(stream[2 * i:2 * i + 2]) % len(options)]
    # Made-up syllables, drawn from the end of the stream, which nothing else uses.
    syllables = lambda script: "".join(pick(letters, -2 - i) for i in range(2 * attempt) for letters in SYLLABLE[script])
    if kind.startswith("name"):
        script = "cyrillic" if re.search("[а-яА-Я]", value) else "latin"
        name = pick(FAMILY[script] if kind == "name_family" else GIVEN[kind[5:] or pick("mf", 1), script], 0)
        return name + (f"-{syllables(script).capitalize()}" if attempt else "")
    if kind == "birth":
        # Days up to 12 are valid in any order of day and month; later attempts use years before 1930, too.
        years = range(1930 if not attempt else 1000, 2010)
        made = iter(range(len(value)))
        return re.sub("[0-9]+", lambda m: str(pick(years, next(made)) if len(m[0]) == 4 else 1 + pick(range(12 if len(m[0]) > 1 else 9), next(made)))
                      .zfill(len(m[0])), value)
    if kind in ("ip", "ip_v6"):
        if kind == "ip_v6" or attempt > SAME_LENGTH:
            return "2001:db8:" + ":".join(f"{pick(range(1, 65536), i):x}" for i in range(6))
        return ".".join(str(1 + pick(range(254), i)) for i in range(4))
    if kind == "email":
        host = f"{syllables('latin')}.example." if attempt else "example."
        return _same_shape(value.split("@")[0], pick) + "@" + host + value.rsplit(".", 1)[-1]
    fixed = {"key": 4, "iban": 2, "card": 1}.get(kind, 0)
    made = value[:fixed] + _same_shape(value[fixed:], pick, symbols=kind != "secret" or not attempt)
    made += "".join(pick("0123456789", len(value) + i) for i in range(attempt - SAME_LENGTH))
    if kind == "card" and _luhn(value) == 0:
        made = made[:-1] + str((int(made[-1]) - _luhn(made)) % 10)
    return made


def _same_shape(value: str, pick, symbols: bool = True) -> str:
    """Digits for digits and letters for letters, in their case; hexadecimal text stays hexadecimal.

    Other characters stay if ``symbols`` is true and become letters otherwise.
    """
    low = "abcdef" if re.fullmatch("[0-9a-f]+", value) else "abcdefghijklmnopqrstuvwxyz"
    kinds = ((str.isdigit, "0123456789"), (str.isupper, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (lambda c: c.isalpha() or not symbols, low))
    return "".join(next((pick(options, i) for test, options in kinds if test(c)), c) for i, c in enumerate(value))


def _luhn(digits: str) -> int:
    """0 for a valid card number."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _in_format(found: str, value: str) -> str:
    """The value's characters, with the separators of the mention it replaces."""
    if len(value) == len(found) or sum(c.isalnum() for c in found) != len(value):
        return value
    rest = iter(value)
    return "".join(next(rest) if c.isalnum() else c for c in found)


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """The documents, with all their columns, with surrogates in ``text`` and their number in ``n_surrogates``.

    Texts are matched by content, so rows with null or repeated ids are
    treated like any others.  A null text stays null.
    """
    cue = F.coalesce(F.col("text").rlike(CUE), F.lit(False))
    keyed = docs.withColumn("_text_key", F.md5(F.col("text").cast("binary")))
    found = checkpointed(keyed.where(cue).select("_text_key", "text").mapInArrow(_mentions, "_text_key string, kind string, value string").distinct())
    mentions, full_names = found.where("kind <> 'full_name'"), found.where("kind = 'full_name'").select("value").distinct()
    if not full_names.isEmpty():
        cue = cue | F.coalesce(F.col("text").rlike(FULL_NAME), F.lit(False))
        pairs = keyed.where(cue).select("_text_key", F.explode(F.array_distinct(F.transform(
            F.regexp_extract_all("text", F.lit(FULL_NAME), F.lit(1)), lambda name: F.initcap(F.lower(name))))).alias("value"))
        words = F.split("value", " ")
        untitled = pairs.join(full_names, "value", "left_semi").select("_text_key", F.inline(F.array(
            F.struct(F.lit("name_").alias("kind"), words[0].alias("value")), F.struct(F.lit("name_family").alias("kind"), words[1].alias("value")))))
        mentions = checkpointed(mentions.union(untitled).distinct())
    some = keyed.where(cue)
    # Titles may leave a given name's gender open, or differ in it; in all texts it gets one surrogate.
    entity = F.when(F.col("kind").rlike("^name_[mf]?$"), "name_given").otherwise(F.col("kind"))
    known = mentions.groupBy(entity.alias("entity"), "value").agg(F.max("kind").alias("kind"))
    chosen = _distinct_surrogates(checkpointed(known.select("kind", "value")), key).withColumn("entity", entity).drop("kind")
    of_text = mentions.withColumn("entity", entity).join(chosen, ["entity", "value"]).groupBy("_text_key").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("\0", "kind", "value"), "surrogate"))).alias("_surrogates"))

    @F.pandas_udf("text string, n int")
    def replaced(column, surrogates):
        import pandas as pd

        return pd.DataFrame([_replace(t, dict(s)) if s is not None else (t, 0) for t, s in zip(column, surrogates)], columns=["text", "n"])

    done = some.join(of_text, "_text_key", "left").withColumn("_new", replaced("text", "_surrogates"))
    names = [F.col("_new.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return docs.where(~cue).withColumn("n_surrogates", F.lit(0)).union(done.select(*names, F.col("_new.n").alias("n_surrogates")))


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(k, kind, value) for k, text in zip(batch.column("_text_key").to_pylist(), batch.column("text").to_pylist())
                 for kind, value in _distinct_mentions(text)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*found)], ["_text_key", "kind", "value"])


def _distinct_mentions(text: str) -> set[tuple[str, str]]:
    """(kind, value) of the entities, and of full names as a whole."""
    found = list(entities(text))
    full = {("full_name", f"{first} {last}") for (_, end, given, first), (start, _, family, last) in pairwise(found)
            if given in ("name_", "name_m", "name_f") and family == "name_family" and text[end:start] == " "}
    return full | {e[2:] for e in found}


def _replace(text: str, surrogates: dict[str, str]) -> tuple[str, int]:
    at, parts, n, named = 0, [], 0, False
    known = {value: kind for kind, value in (k.split("\0", 1) for k in sorted(surrogates)) if kind.startswith("name")}
    for start, end, kind, value in entities(text, known):
        found, new = text[start:end], surrogates[f"{kind}\0{value}"]
        is_name = kind.startswith("name")
        parts += [text[at:start], (new.upper() if found.isupper() else new) if is_name else new if kind == "ip_v6" else _in_format(found, new)]
        # A given name and the family name after it are one mention.
        n += not (named and is_name and text[at:start] == " ")
        at, named = end, is_name
    return "".join([*parts, text[at:]]), n


def _distinct_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate), all different and none an entity itself; all kinds of names count as one."""
    found = found.withColumn("class", F.substring_index("kind", "_", 1))

    @F.pandas_udf("string")
    def draw(kind, value, attempt):
        return kind.combine(value, lambda k, v: (k, v)).combine(attempt, lambda kv, a: surrogate(key, *kv, a))

    pending, settled, attempt = found, None, 0
    while True:
        drawn = pending.withColumn("surrogate", draw("kind", "value", F.lit(attempt)))
        taken = found.select("class", F.col("value").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("class", "surrogate"))
        free = drawn.join(taken, ["class", "surrogate"], "left_anti")
        first = free.groupBy("class", "surrogate").agg(F.min(F.struct("kind", "value")).alias("of")).select(
            "class", "of.kind", "of.value", "surrogate")
        settled = checkpointed(first if settled is None else settled.union(first))
        pending = checkpointed(found.join(settled, ["kind", "value"], "left_anti").select(found.columns))
        if pending.isEmpty():
            return settled.drop("class")
        attempt += 1


def private_data_removed(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """All documents with surrogates for personal data and secrets.

    Whoever has the key can test guesses, so each run draws its own; give one to get
    the same surrogates again.
    """
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return with_surrogates(docs, key or secrets.token_bytes(32))
