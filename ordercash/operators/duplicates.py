"""Parties entered more than once under other spellings.

Two names are close when few single-character changes turn one into the other. Names so close
share a text that is left when few characters are taken out of the beginning of each. So each
distinct name is listed under these texts, and only names that meet there are compared. A
word that very many names have in common brings none of them together.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercash.sources.tables import Tables

#: Characters that the shorter name must have for one change to be allowed, and for two.
ONE_CHANGE, TWO_CHANGES = 10, 20
#: Characters at the beginning of a name from which some are taken out.
BEGINNING = 30


def accented_letters() -> tuple[str, str]:
    """Lower-case letters that have combining marks, and the same letters without these."""
    letters = {}
    for code in range(0xC0, sys.maxunicode + 1):
        base, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and all(map(unicodedata.combining, marks)):
            letters[chr(code)] = base
    return "".join(letters), "".join(letters.values())


def plain_name(name: Column) -> Column:
    """``name`` in lower case, without accents, and with one space for everything but letters and digits."""
    letters = F.regexp_replace(F.translate(F.lower(name), *accented_letters()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(letters, r"[^\p{L}\p{Nd}]+", " "))


def changes_allowed(length: Column) -> Column:
    """The changes by which names may differ, given the length of the shorter one."""
    return F.when(length < ONE_CHANGE, 0).when(length < TWO_CHANGES, 1).otherwise(2)


def named_parties(t: Tables) -> DataFrame:
    """``party_id``, ``is_company``, ``name`` and ``siret`` of all parties, known or still to be imported.

    A party in both tables counts as it is known. Parties that are neither company nor person have no name.
    """
    pending = t.party_import.join(t.party.select("party_id"), "party_id", "left_anti")
    is_company = F.col("company").isNotNull()
    name = F.when(is_company, F.col("company.name")).otherwise(F.concat_ws(" ", "person.name", "person.first_name"))
    digits = F.regexp_replace("company.siret", "[^0-9]", "")
    return t.party.unionByName(pending).select(
        "party_id", is_company.alias("is_company"), plain_name(name).alias("name"), F.when(digits != "", digits).alias("siret")
    )


def _without_some(name: Column) -> Column:
    """Hashes of what is left of the beginning of ``name`` without up to as many characters as may change."""
    start = F.substring(name, 1, BEGINNING)
    places = F.sequence(F.lit(1), F.length(start))

    def without(text: Column, place: Column) -> Column:
        return F.concat(F.substr(text, F.lit(1), place - 1), F.substr(text, place + 1))

    one = F.transform(places, lambda i: without(start, i))
    # The second character is taken from behind the first, so that each two are taken once.
    two = F.flatten(F.transform(places, lambda i: F.transform(F.sequence(i, F.length(start)), lambda j: without(without(start, i), j))))
    allowed = changes_allowed(F.length(name))
    texts = F.when(allowed == 0, F.array(start)).when(allowed == 1, F.concat(F.array(start), one)).otherwise(F.concat(F.array(start), one, two))
    return F.array_distinct(F.transform(texts, lambda text: F.xxhash64(text)))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of different close names, ``name`` before ``other``, and their ``edits``; both of the same ``is_company``."""
    numbered = names.withColumn("id", F.xxhash64("is_company", "name"))
    listed = numbered.select("id", F.explode(_without_some(F.col("name"))).alias("left"))
    # Some names are listed under hundreds of texts, so the list is far longer than the table it is estimated from: never broadcast it.
    a, b = listed.alias("a").hint("merge"), listed.alias("b")
    met = a.join(b, (F.col("a.left") == F.col("b.left")) & (F.col("a.id") < F.col("b.id"))).select("a.id", F.col("b.id").alias("other_id")).distinct()
    others = numbered.select("is_company", F.col("name").alias("other"), F.col("id").alias("other_id"))
    both = met.join(numbered, "id").join(others, ["other_id", "is_company"])
    pairs = both.select("is_company", F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other"))
    allowed = changes_allowed(F.least(F.length("name"), F.length("other")))
    return pairs.withColumn("edits", F.levenshtein("name", "other", 2)).filter(F.col("edits").between(0, allowed))


def party_duplicates(t: Tables) -> DataFrame:
    """Pairs of companies with the same SIRET, or with close names and a SIRET missing, and of persons with close names.

    Names are compared once however many parties have them. ``edits`` is NULL where the names aren't close.
    """
    parties = named_parties(t)
    named = parties.filter("name != ''")
    names = named.select("is_company", "name").distinct()
    close = close_names(names).unionByName(names.select("is_company", "name", F.col("name").alias("other"), F.lit(0).alias("edits")))
    one = named.withColumnsRenamed({"party_id": "a", "siret": "siret_a"})
    two = named.select("is_company", F.col("party_id").alias("b"), F.col("name").alias("other"), F.col("siret").alias("siret_b"))
    by_name = one.join(close, ["is_company", "name"]).join(two, ["is_company", "other"])
    known = F.coalesce(F.col("siret_a") == F.col("siret_b"), F.lit(False))
    missing = F.col("siret_a").isNull() | F.col("siret_b").isNull()
    # Equal names meet in both orders.
    by_name = by_name.filter((F.col("a") != F.col("b")) & ((F.col("name") != F.col("other")) | (F.col("a") < F.col("b"))))
    by_name = by_name.filter(missing | known).select(F.least("a", "b").alias("party_id"), F.greatest("a", "b").alias("duplicate_id"), "edits")

    registered = parties.filter(F.col("siret").isNotNull()).select("siret", "party_id")
    same = registered.join(registered.withColumnRenamed("party_id", "duplicate_id"), "siret").filter("party_id < duplicate_id")
    same = same.select("party_id", "duplicate_id", F.lit(True).alias("same_siret"))
    return by_name.join(same, ["party_id", "duplicate_id"], "full").select(
        "party_id", "duplicate_id", F.coalesce("same_siret", F.lit(False)).alias("same_siret"), "edits"
    )
