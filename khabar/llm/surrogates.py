"""Personal data replaced by made-up data of the same kind and form.

The same person, number or address gets the same surrogate everywhere,
whatever its spelling; different ones never share a surrogate.  Each part of
a name has its own, so that a person named in full and by surname alone stays
one person.  Surrogates depend on a secret key.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khabar.sinks.files import written

#: Forms of address that a name follows.
TITLES = ["Mr", "Ms", "Dr", "Mrs", "Herr", "Frau", "Señor", "Señora", "Monsieur", "Madame", "Mme"]

#: Small words within names.
PARTICLES = ["von", "van", "der", "den", "zu", "zur", "de", "del", "la", "las", "los", "le", "du", "da", "di", "dos", "y", "bin", "ibn", "al"]

#: A capitalised part of a name, without an English genitive, or an initial before another part.
PART = (r"(?!(?:" + "|".join(TITLES) + r")(?!\p{L}))\p{Lu}(?:\p{L}+(?:['’-](?!s(?!\p{L}))\p{L}+){0,9}+|['’]\p{L}+(?:-\p{L}+){0,9}+|\.(?= \p{Lu}))")

#: Forms of phone numbers: North American, international, then national ones of French, German, British and Spanish
#: kind, and any grouping behind a word for phone.
PHONES = [
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+33[ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?\d{2}){4}|\+34(?:[ .-]?\d){9}",
    r"(?:\+|00(?=[1-9]\d{0,2}[ .-]))(?=(?:[ .()/-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ ./-]?\d{1,12}){1,6}",
    r"0[1-9](?:[ .-]\d{2}){4}",
    r"(?:\(0\d{2,4}\) ?|0\d{2,4}(?: ?[/-] ?| ))(?:\d{5,8}|\d{3,4}[ -]\d{3,4}|\d{2,3}(?:[ -]\d{2}){2,3})",
    r"[679]\d{2}(?: \d{2}){3}|9\d \d{3} \d{2} \d{2}",
    r"(?<=(?:[Tt]el|[Tt]él|[Ff]on|fono|[Pp]hone|[Mm]óvil|[Mm]obile?|Handy)[.:]{0,2} )\d{2,4}(?:[ ./-]?\d{2,4}){2,4}",
]

#: What is looked for, in this order where kinds could overlap.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    "card": r"(?<!\w)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\w)",
    "phone": r"(?=[+(\d])(?<!\w)(?:" + "|".join(PHONES) + r")(?!\w)",
    "number": r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)",
    "name": (r"(?=\p{Lu})(?<=\b(?:" + "|".join(TITLES) + r")\.? )" + PART
             + r"(?: (?:(?:" + "|".join(PARTICLES) + r") ){0,3}" + PART + "){0,30}"),
}

#: Letters that stand in for each other, so that script and sound stay.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãéèêëíîïóôöõúùûü", "åāăąæęěėēìįıòōőøœūůűýÿ", "çćčďđğłñńňřśşšßťþźżž",
           "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ёіїє", "ґђћўјљњ", "ьъ", "αεηιουω", "άέήίόύώϊϋΐΰ", "βγδζθκλμνξπρστφχψ"]

#: Draws in one form before the next longer one is taken.
DRAWS = 3


def whole_pattern() -> str:
    """All kinds in one pattern."""
    return "|".join(x.replace("([ -]?)", "(?<gap>[ -]?)").replace(r"\1", r"\k<gap>") for x in KINDS.values())


def kind_of(entity: Column) -> Column:
    found = F.lit("name")
    for kind, test in (("number", r"^\d{3}-\d{2}-\d{4}$"), ("phone", r"^[+(\d]"), ("card", r"^(\d[ -]?){15}\d$"),
                       ("address", r"^\d+(\.\d+){3}$"), ("email", "@")):
        found = F.when(entity.rlike(test), kind).otherwise(found)
    return found


def _drawn(alphabet: str, seed: Column) -> Column:
    return F.substring(F.lit(alphabet), (F.pmod(seed, F.lit(len(alphabet))) + 1).cast("int"), F.lit(1))


def _added(identity: Column, kind: Column, seed: Column, n: int) -> Column:
    """``n`` more letters of the identity's script, or digits for a number."""
    vowels, consonants = (F.when(identity.rlike("[а-яё]"), x).when(identity.rlike("[α-ω]"), y).otherwise(z)
                          for x, y, z in (("аеиоу", "αειοω", "aeiou"), ("бдклм", "βδκλμ", "bdklm")))
    drawn = lambda i, letters: F.substring(letters, (F.pmod(F.xxhash64(seed, F.lit(-i)), F.lit(5)) + 1).cast("int"), F.lit(1))
    return F.concat(F.lit(""), *(F.when(kind.isin("card", "phone", "number"), _drawn("0123456789", F.xxhash64(seed, F.lit(-i))))
                                 .otherwise(drawn(i, vowels if i % 2 else consonants)) for i in range(1, n + 1)))


def surrogate(identity: Column, kind: Column, attempt: int, secret: str) -> Column:
    """A keyed stand-in for an identity: letters for letters of the same script, digits for digits.

    Numbers don't begin with a new zero, parts of network addresses stay
    below 256, the last part of a mail address stays, and so does the last
    letter of each part of a name, which in many languages tells its gender.

    Later attempts have wider forms, so that there is always a free one: more
    letters or digits behind the first, and for network addresses any numbers
    below 256 and in the end below 1000.
    """
    longer = attempt // DRAWS
    letters = F.filter(F.split(identity, ""), lambda x: x != "")
    seed = F.xxhash64(F.sha2(F.concat_ws("\x1f", F.lit(secret), kind, identity, F.lit(str(attempt))), 256))
    at = lambda i, step=0: F.xxhash64(seed, i + step)
    ending = F.length(F.substring_index(identity, ".", -1))

    def stand_in(x: Column, i: Column) -> Column:
        before, after = F.get(letters, i - 1), F.get(letters, i + 1)
        digit_first = F.coalesce(~before.rlike(r"\d"), F.lit(True))
        three = digit_first & after.rlike(r"\d") & F.get(letters, i + 2).rlike(r"\d")
        new = F.when(x.rlike(r"\d"), F.when((kind == "address") & three, "1").when(digit_first & (x != "0"), _drawn("123456789", at(i)))
                     .otherwise(_drawn("0123456789", at(i))))
        for alphabet in LETTERS:
            new = new.when(F.instr(F.lit(alphabet), x) > 0, _drawn(alphabet, at(i)))
        stays = ((kind == "name") & (i > 0) & F.coalesce(~after.rlike(r"\p{L}"), F.lit(True))) | (
            (kind == "email") & (i >= F.size(letters) - ending))
        return F.when(stays, x).otherwise(F.coalesce(new, x))

    new = F.array_join(F.transform(letters, stand_in), "")
    if not longer:
        return new
    numbers = F.transform(F.split(identity, r"\."), lambda x, i: F.pmod(at(i), F.lit(256 if longer < 4 else 1000)).cast("string"))
    return F.when(kind == "address", F.array_join(numbers, ".")).otherwise(
        F.concat(F.substring(new, 1, 1), _added(identity, kind, seed, longer), F.substring(new, F.lit(2), F.length(new))))


def identity_of(entity: Column, kind: Column) -> Column:
    """What spellings of one entity have in common: no case, and numbers without their separators."""
    return F.when(kind.isin("card", "phone", "number"), F.regexp_replace(entity, r"\D", "")).otherwise(F.lower(entity))


def in_form_of(entity: Column, kind: Column, new: Column) -> Column:
    """The new identity with the case and separators of the entity; what it is longer by follows the first letter or digit."""
    old = F.filter(F.split(entity, ""), lambda x: x != "")
    numbered = kind.isin("card", "phone", "number")
    more = F.length(new) - F.length(identity_of(entity, kind))
    place = lambda i: F.when(numbered, F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"\D", ""))).otherwise(i + 1)
    letter = lambda i: F.when(place(i) == 1, F.substring(new, F.lit(1), F.lit(1))).otherwise(F.substring(new, place(i) + more, F.lit(1)))
    added = F.substring(new, F.lit(2), more)
    added = F.when(entity == F.upper(entity), F.upper(added)).otherwise(added)
    formed = F.array_join(F.transform(old, lambda x, i: F.when(numbered & ~x.rlike(r"\d"), x).otherwise(F.concat(
        F.when(x != F.lower(x), F.upper(letter(i))).otherwise(letter(i)), F.when(place(i) == 1, added).otherwise("")))), "")
    return F.when(kind == "address", new).otherwise(formed)


def choose_surrogates(identities: DataFrame, secret: str) -> DataFrame:
    """kind, identity, surrogate: no surrogate is given twice or is a real identity of its kind.

    Those that clash draw again until none does, in longer forms once the
    identity's own form seems used up.
    """
    chosen, waiting = None, identities
    for attempt in count():
        drawn = waiting.withColumn("surrogate", surrogate(F.col("identity"), F.col("kind"), attempt, secret))
        taken = identities.select("kind", F.col("identity").alias("surrogate"))
        if chosen is not None:
            taken = taken.unionByName(chosen.select("kind", "surrogate"))
        same = Window.partitionBy("kind", "surrogate").orderBy("identity")
        drawn = written(drawn.withColumn("nth", F.row_number().over(same))
                        .join(taken.distinct().withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left")
                        .withColumn("free", F.col("taken").isNull() & (F.col("nth") == 1))
                        .select("kind", "identity", "surrogate", "free"), "surrogates")
        good = drawn.where("free").drop("free")
        chosen = good if chosen is None else chosen.unionByName(good)
        waiting = drawn.where("not free").select("kind", "identity")
        if not waiting.limit(1).count():
            break
    return chosen


def names_again(names: Column) -> Column:
    """A pattern for names of a text where they stand without a form of address: in full or by surname, also in capitals."""
    def one_of(words: Column) -> Column:
        spelt = F.array_distinct(F.concat(words, F.transform(words, F.upper)))
        return F.concat(F.lit(r"(?:\Q"), F.array_join(spelt, r"\E|\Q"), F.lit(r"\E)"))

    parts = F.flatten(F.transform(names, lambda x: F.split(x, " ")))
    surnames = F.transform(names, lambda x: F.substring_index(x, " ", -1))
    return F.concat(F.lit(r"(?=\p{Lu})(?<![\p{L}\p{N}_-])(?:"), one_of(parts), F.lit(" ){0,30}"), one_of(surnames),
                    F.lit(r"(?![\p{L}\p{N}_-])"))


def parts_of(entity: Column) -> Column:
    """What of an entity gets surrogates of its own: the capitalised parts of a name, all of anything else."""
    return F.when(kind_of(entity) == "name", F.filter(F.split(entity, " "), lambda x: x.rlike(r"^\p{Lu}"))).otherwise(F.array(entity))


def replace_personal_data(documents: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``text`` with surrogates, and n_replaced.

    Finds mail and network addresses, card, phone and social security
    numbers, and names behind a form of address.  Where such a name stands
    again in the same text without one, in full or by surname, it is replaced
    too; a given name alone stays.  Null texts stay null with nothing replaced; all else in a text stays as it is.  Keys identify
    documents; other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    likely = F.col("text").rlike("[0-9@]")  # a quick look spares most texts the patterns
    for title in TITLES:
        likely = likely | F.col("text").contains(title)
    marked = rows.withColumn("found", F.when(likely, F.regexp_extract_all("text", F.lit(whole_pattern()), F.lit(0))))
    names = F.filter("found", lambda x: kind_of(x) == "name")
    marked = marked.withColumn("pattern", F.when(F.size(names) > 0, F.concat(F.lit(whole_pattern() + "|"), names_again(names))))
    marked = marked.withColumn("found", F.when(F.col("pattern").isNotNull(), F.regexp_extract_all("text", "pattern", F.lit(0)))
                               .otherwise(F.col("found")))
    kind = kind_of(F.col("entity"))
    held = written(marked.where(F.size("found") > 0).select("key", F.explode(F.array_distinct(F.flatten(F.transform("found", parts_of)))).alias("entity"))
                   .withColumn("kind", kind).withColumn("identity", identity_of(F.col("entity"), F.col("kind"))), "personal-data")
    chosen = choose_surrogates(held.select("kind", "identity").distinct(), secret)
    entities = (held.select("kind", "identity", "entity").distinct().join(chosen, ["kind", "identity"])
                .select("entity", in_form_of(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("new")))
    known = (held.select("key", "entity").join(entities, "entity")
             .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("entity", "new"))).alias("new")))
    new = F.col("new")
    in_parts = lambda x: F.array_join(F.transform(F.split(x, " "), lambda part: F.coalesce(new[part], part)), " ")
    replaced = F.transform("found", lambda x: F.coalesce(new[x], in_parts(x)))
    between = F.split("text", F.coalesce("pattern", F.lit(whole_pattern())), -1)
    joined = F.array_join(F.zip_with(between, replaced, lambda x, y: F.concat(x, F.coalesce(y, F.lit("")))), "")
    n = F.coalesce(F.greatest(F.size("found"), F.lit(0)), F.lit(0)).cast("long")
    changed = marked.where(F.size("found") > 0).join(known, "key").select("key", joined.alias("text"), n.alias("n_replaced"))
    same = marked.where(F.coalesce(F.size("found"), F.lit(0)) <= 0).select("key", "text", F.lit(0).cast("long").alias("n_replaced"))
    return changed.unionByName(same).select(F.col("key").alias(key), F.col("text").alias(text), "n_replaced")
