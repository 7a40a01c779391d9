"""Which licenses a text names, found by ordered signature rules.

A text becomes its words, lower-case and without punctuation, so `Apache-2.0` reads `apache 2 0`.
Every rule is a regular expression with one key word, marked by an @, and is tried only where that
word stands, on the few words around it. Rules overlap on purpose: a detection inside another one of
the same or a stronger kind is dropped, so "cc by nc nd" isn't also reported as "cc by".

All of it is built-in Spark expressions on one row at a time; nothing is shuffled."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: ASCII ones other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words before and after a key word that a rule may look at.
BEFORE, AFTER = 12, 24

#: Phrases that count as a license statement wherever their words stand, and what they state.
PHRASES = [("mit", "under the @mit license"), ("apache-2", "@apache license version 2"), ("cc-by-nc", "@cc by nc")]

#: How licenses are named.
NAMES = [
    ("mit-0", r"@mit (?:0|no attribution)"),
    ("mit", r"@mit(?: x11| expat)?"),
    ("mit", r"@expat"),
    ("mit", r"@x11"),
    ("apache-2", r"@apache(?: software)?(?: licen[cs]e)?(?: version| v)? v?2(?: 0)?"),
    ("apache-2", r"@apache(?: licen[cs]e)? v2(?: 0)?"),
    ("apache-2", r"@apache2"),
    ("apache-1.1", r"@apache(?: software)?(?: licen[cs]e)?(?: version| v)? v?1 1"),
    ("apache", r"@apache(?: software)?"),
    ("agpl-3", r"(?:gnu )?@agpl(?: version| v)? v?3(?: 0)?(?: only| or later)?"),
    ("agpl-3", r"@agplv3"),
    ("agpl-3", r"(?:gnu )?@affero general public licen[cs]e(?: version| v)? v?3(?: 0)?"),
    ("agpl", r"(?:gnu )?@affero general public"),
    ("lgpl-3", r"(?:gnu )?@lgpl(?: version| v)? v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-3", r"@lgplv3"),
    ("lgpl-2.1", r"(?:gnu )?@lgpl(?: version| v)? v?2 1(?: only| or later)?"),
    ("lgpl-2.1", r"@lgplv2 1"),
    ("lgpl-3", r"(?:gnu )?@lesser general public licen[cs]e(?: version| v)? v?3(?: 0)?"),
    ("lgpl-2.1", r"(?:gnu )?@lesser general public licen[cs]e(?: version| v)? v?2 1"),
    ("lgpl-2", r"(?:gnu )?@library general public licen[cs]e(?: version| v)? v?2(?: 0)?"),
    ("lgpl", r"(?:gnu )?@lesser general public"),
    ("gpl-3", r"(?:gnu )?@gpl(?: version| v)? v?3(?: 0)?(?: only| or later)?"),
    ("gpl-3", r"(?:gnu )?@gplv3"),
    ("gpl-3", r"@gpl3"),
    ("gpl-2", r"(?:gnu )?@gpl(?: version| v)? v?2(?: 0)?(?: only| or later)?"),
    ("gpl-2", r"(?:gnu )?@gplv2"),
    ("gpl-2", r"@gpl2"),
    ("gpl-3", r"@gnu general public licen[cs]e(?: version| v)? v?3(?: 0)?"),
    ("gpl-2", r"@gnu general public licen[cs]e(?: version| v)? v?2(?: 0)?"),
    ("gpl", r"@gnu general public"),
    ("gpl", r"(?:gnu )?@gpl"),
    ("gfdl", r"@gnu free documentation(?: licen[cs]e)?(?: version| v)?(?: 1 [123])?"),
    ("gfdl", r"@gfdl(?: 1 [123])?"),
    ("bsd-2-clause", r"@bsd (?:2|two) clause"),
    ("bsd-2-clause", r"(?:(?:2|two) clause|simplified|freebsd) @bsd"),
    ("bsd-3-clause", r"@bsd (?:3|three) clause"),
    ("bsd-3-clause", r"(?:(?:3|three) clause|new|revised|modified) @bsd"),
    ("bsd-4-clause", r"@bsd (?:4|four) clause"),
    ("bsd-4-clause", r"(?:(?:4|four) clause|original) @bsd"),
    ("0bsd", r"(?:0|zero) clause @bsd"),
    ("0bsd", r"@0bsd"),
    ("bsd", r"@bsd(?: style)?"),
    ("cc-by-nc-nd", r"@cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", r"@cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", r"@cc by nc(?: [1-4] 0)?"),
    ("cc-by-nd", r"@cc by nd(?: [1-4] 0)?"),
    ("cc-by-sa", r"@cc by sa(?: [1-4] 0)?"),
    ("cc-by", r"@cc by(?: [1-4] 0)?"),
    ("cc0", r"@cc0(?: 1 0)?(?: universal)?"),
    ("cc0", r"@cc zero(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", r"creative @commons attribution non ?commercial no ?deriv(?:atives|ative works|s)(?: [1-4] 0)?"),
    ("cc-by-nc-sa", r"creative @commons attribution non ?commercial share ?alike(?: [1-4] 0)?"),
    ("cc-by-nc", r"creative @commons attribution non ?commercial(?: [1-4] 0)?"),
    ("cc-by-nd", r"creative @commons attribution no ?deriv(?:atives|ative works|s)(?: [1-4] 0)?"),
    ("cc-by-sa", r"creative @commons attribution share ?alike(?: [1-4] 0)?"),
    ("cc-by", r"creative @commons attribution(?: [1-4] 0)?"),
    ("cc0", r"creative @commons (?:zero|0|cc0|public domain dedication)"),
    ("cc", r"creative @commons"),
    ("mpl-2", r"@mozilla public(?: licen[cs]e)?(?: version| v)? v?2(?: 0)?"),
    ("mpl-1.1", r"@mozilla public(?: licen[cs]e)?(?: version| v)? v?1 1"),
    ("mpl", r"@mozilla public"),
    ("mpl-2", r"@mpl(?: version| v)? v?2(?: 0)?"),
    ("epl-2", r"@eclipse public(?: licen[cs]e)?(?: version| v)? v?2(?: 0)?"),
    ("epl-1", r"@eclipse public(?: licen[cs]e)?(?: version| v)? v?1(?: 0)?"),
    ("epl", r"@eclipse public"),
    ("cddl-1", r"@cddl(?: 1 [01])?"),
    ("cddl-1", r"common @development and distribution"),
    ("eupl-1.2", r"@eupl(?: v)?(?: 1 2)?"),
    ("eupl-1.2", r"@european union public"),
    ("osl-3", r"@osl 3(?: 0)?"),
    ("osl-3", r"open @software licen[cs]e(?: version| v)? v?3(?: 0)?"),
    ("afl-3", r"@academic free"),
    ("artistic-2", r"@artistic(?: licen[cs]e)?(?: version| v)? v?2(?: 0)?"),
    ("artistic", r"perl @artistic"),
    ("bsl-1", r"@boost software"),
    ("bsl-1", r"@bsl 1 0"),
    ("busl-1.1", r"business @source"),
    ("busl-1.1", r"@busl(?: 1 1)?"),
    ("elastic-2", r"@elastic(?: licen[cs]e)? 2(?: 0)?"),
    ("sspl-1", r"@sspl(?: v?1)?"),
    ("sspl-1", r"server @side public"),
    ("isc", r"@isc"),
    ("zlib", r"@zlib(?: libpng)?"),
    ("unlicense", r"@unlicense"),
    ("wtfpl", r"@wtfpl"),
    ("postgresql", r"@postgresql"),
    ("python-2", r"python @software foundation"),
    ("python-2", r"@psf(?: 2 0)?"),
    ("openssl", r"@openssl"),
    ("ofl-1.1", r"(?:sil )?open @font"),
    ("ofl-1.1", r"@ofl(?: 1 1)?"),
    ("odbl-1", r"open @database"),
    ("odbl-1", r"@odbl(?: 1 0)?"),
    ("odc-by", r"open data @commons attribution"),
    ("pddl-1", r"@pddl(?: 1 0)?"),
    ("ms-pl", r"@microsoft public"),
    ("ms-rl", r"@microsoft reciprocal"),
    ("upl-1", r"universal @permissive"),
    ("ogl-3", r"open @government"),
    ("etalab-2", r"@etalab(?: 2 0)?"),
    ("openrail", r"@openrail(?: m)?"),
    ("openrail", r"@bigscience(?: bloom)? rail"),
    ("llama", r"@llama (?:[234](?: [0-9])? )?community"),
]
#: What a name, put for the <>, stands in, and how sure that makes its license; the surest first.
CONTEXTS = [
    (1.0, r"spdx licen[cs]e identifier <>"),
    (0.9, r"(?:licen[cs]ed|released|distributed|available|published|provided|offered|covered|shared)(?: [^ ]+){0,3} under (?:an? |the )?(?:terms of )?(?:an? |the )?<>(?: international| unported)?(?: licen[cs]e)?"),
    (0.8, r"(?:subject to|governed by|according to|in accordance with) (?:the )?(?:terms of )?(?:the )?<>(?: licen[cs]e)?"),
    (0.7, r"<> licen[cs]e[sd]?"),
    (0.7, r"licen[cs]e (?:is |type )?<>"),
]
#: Names that mean a license wherever they stand, as they mean nothing else.
UNMISTAKABLE = r"@(?:agpl|lgpl|gpl|gfdl|0bsd|cc by|cc0|cddl|eupl|wtfpl|unlicense|odbl|pddl|openrail|gnu)|creative @commons"
MENTIONED = 0.5
#: Sentences of license texts and notices.
SENTENCES = [
    ("mit", r"permission is @hereby granted free of charge to any person obtaining a copy"),
    ("isc", r"permission to use copy modify and or @distribute this software for any purpose"),
    ("bsd", r"@redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", r"neither the name of (?:[^ ]+ ){1,6}nor the names of its @contributors"),
    ("gpl", r"this program is free software you can @redistribute it and or modify"),
    ("zlib", r"in no event will the @authors be held liable for any damages arising from the use of this software"),
    ("unlicense", r"free and @unencumbered software released into the public domain"),
    ("public-domain", r"(?:dedicated|released|placed)(?: [^ ]+){0,3} (?:to|into|in) the public @domain"),
    ("all-rights-reserved", r"all rights @reserved"),
    ("proprietary", r"@unauthori[sz]ed copying of this (?:file|software|document)"),
    ("proprietary", r"@proprietary and confidential"),
]
CERTAIN = 0.9

RULES = "map<string, array<struct<kind: int, phrase: boolean, label: string, sure: double, pattern: string>>>"


@dataclass(frozen=True)
class Rule:
    """`kind` orders rules by strength: 0 is the strongest."""

    kind: int
    phrase: bool
    label: str
    sure: float
    pattern: str

    @property
    def key_word(self) -> str:
        return re.search("@([a-z0-9]+)", self.pattern)[1]


def rules() -> list[Rule]:
    """All rules in order: phrases, sentences, then every name in every context, then names alone."""
    out = [Rule(1, True, label, CERTAIN, p) for label, p in PHRASES]
    out += [Rule(1, False, label, CERTAIN, p) for label, p in SENTENCES]
    for kind, (sure, context) in enumerate(CONTEXTS):
        out += [Rule(kind, False, label, sure, context.replace("<>", name)) for label, name in NAMES]
    alone = [(label, name) for label, name in NAMES if re.search(UNMISTAKABLE, name.replace("(?:gnu )?", ""))]
    return out + [Rule(len(CONTEXTS), False, label, MENTIONED, name) for label, name in alone]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def folded_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case, joined by one space."""
    # Two other characters would turn into a-z as well.
    kept = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")), F.lit("\u0130"), F.lit("\u0131"))
    return F.btrim(F.regexp_replace(F.lower(kept), SEPARATORS, " "))


def _detect(words: Column) -> Column:
    """Every rule's detections, overlapping ones included, in the order of key words."""
    by_word = defaultdict(list)
    for rule in rules():
        by_word[rule.key_word].append(asdict(rule) | {"pattern": f"(?<= ){rule.pattern}(?= )"})
    # Read once, when the query is planned.
    table = F.from_json(F.lit(json.dumps(by_word)), RULES)

    def around(at: Column) -> Column:
        before = F.slice(words, F.greatest(at - BEFORE, F.lit(0)) + 1, F.least(at, F.lit(BEFORE)))
        after = F.array_join(F.slice(words, at + 1, AFTER), " ")
        return F.concat(F.lit(" "), F.array_join(before, " "), F.lit(" @"), after, F.lit(" "))

    def tried(at: Column, text: Column, rule: Column) -> Column:
        def found(hit: Column) -> Column:
            start = at - _spaces(F.substring_index(hit, "@", 1))
            return F.when(
                hit.isNotNull(),
                F.struct(
                    start.alias("start"),
                    (start + _spaces(hit) + 1).alias("end"),
                    *[rule[n].alias(n) for n in ("kind", "phrase", "label", "sure")],
                ),
            )

        return _let(F.regexp_substr(text, rule["pattern"]), found)

    def at_word(spot: Column) -> Column:
        own = F.element_at(table, spot["word"])
        return _let(around(spot["at"]), lambda text: F.transform(own, lambda rule: tried(spot["at"], text, rule)))

    placed = F.transform(words, lambda w, i: F.when(w.isin(*by_word), F.struct(i.alias("at"), w.alias("word"))))
    return F.array_compact(F.flatten(F.transform(F.array_compact(placed), at_word)))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _outermost(found: Column) -> Column:
    """Detections that don't lie inside another one of the same or a stronger kind."""

    def order(x: Column, y: Column) -> Column:
        keys = [(x["start"], y["start"]), (y["end"], x["end"]), (x["kind"], y["kind"])]
        return F.coalesce(*[F.nullif(F.signum(a - b).cast("int"), F.lit(0)) for a, b in keys], F.lit(0))

    # By start, so a detection lies inside an earlier one if that one's kind reached its end.
    def step(state: Column, x: Column) -> Column:
        inside = F.element_at(state["reach"], x["kind"] + 1) >= x["end"]
        reach = F.transform(state["reach"], lambda r, kind: F.when(kind >= x["kind"], F.greatest(r, x["end"])).otherwise(r))
        kept = F.when(inside, state["kept"]).otherwise(F.array_append(state["kept"], x))
        return F.struct(reach.alias("reach"), kept.alias("kept"))

    start = F.struct(
        F.array_repeat(F.lit(0), len(CONTEXTS) + 1).alias("reach"), F.filter(found, lambda x: F.lit(False)).alias("kept")
    )
    return F.aggregate(F.array_sort(found, order), start, step, lambda state: state["kept"])


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with n_words, phrases (start and end, in words from 0, of every stated phrase) and
    licenses (start, end, kind, phrase, label, sure of every detection that isn't inside another).

    Texts are read whole; a null text has no words. Columns of these names are replaced."""
    words = _let(folded_words(F.col(text)), lambda t: F.when(t != "", F.split(t, " ")).otherwise(F.array().cast("array<string>")))

    def summary(w: Column) -> Column:
        def parts(found: Column) -> Column:
            return F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.filter(found, lambda x: x["phrase"]).alias("phrases"),
                _outermost(found).alias("licenses"),
            )

        return _let(_detect(w), parts)

    names = ["n_words", "phrases", "licenses"]
    scanned = docs.drop(*names).withColumn("_scan", _let(words, summary))
    return scanned.select(*docs.drop(*names).columns, *[F.col("_scan")[n].alias(n) for n in names])
