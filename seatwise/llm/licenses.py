"""License scan: which licenses does a document name, and how firmly?

A text becomes its words, each followed by its number, so that a regular expression over
words also reports where it matched.  Signature rules are tried only where their keyword
occurs.  Of detections that lie within each other, the outer one stands unless the inner one
has a higher priority.  Everything runs in Spark's own functions, row by row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that always count, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: label: keyword: name, as a regular expression over words.  The keyword is part of a word in
#: whatever the name matches.
NAMES = r"""
0bsd: bsd: 0bsd|zero clause bsd
afl-3.0: academic: academic free( software)?( 3 0)?
agpl-3.0: affero: (gnu )?affero general public|gnu affero
agpl-3.0: agpl: agpl( ?v?3)?( 0)?
apache-1.0: apache: apache( software)?( version)? 1 0
apache-1.1: apache: apache( software)?( version)? 1 1
apache-2.0: apache: apache( software)?( license)?( version)?( v?2)?( 0)?(?!( software)?( license)?( version)? v?1)
apsl: apple: apple public source
artistic-1.0: artistic: artistic 1 0
artistic-2.0: artistic: (perl )?artistic( 2 0)?
beerware: beerware: beerware
blueoak-1.0.0: blue: blue oak model
bsd-2-clause: bsd: (bsd 2 clause|2 clause bsd|simplified bsd|freebsd)
bsd-3-clause: bsd: (bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)
bsd-4-clause: bsd: (bsd 4 clause|4 clause bsd|original bsd)
bsd: bsd: bsd( style)?
bsl-1.0: boost: boost( software)?( 1 0)?
bsl-1.0: bsl: bsl( 1 0)?
busl-1.1: business: business source( 1 1)?
cc-by: attribution: (creative commons )?attribution( [1-4] [05])?( international| unported)?
cc-by: by: (cc|creative commons) by( [1-4] [05])?( international| unported)?
cc-by-nc: commercial: (creative commons )?attribution non ?commercial( [1-4] [05])?( international| unported)?
cc-by-nc: by: (cc|creative commons) by nc( [1-4] [05])?( international| unported)?
cc-by-nc-nd: deriv: (creative commons )?attribution non ?commercial no ?deriv(s|atives)( [1-4] [05])?( international| unported)?
cc-by-nc-nd: by: (cc|creative commons) by nc nd( [1-4] [05])?( international| unported)?
cc-by-nc-sa: alike: (creative commons )?attribution non ?commercial share ?alike( [1-4] [05])?( international| unported)?
cc-by-nc-sa: by: (cc|creative commons) by nc sa( [1-4] [05])?( international| unported)?
cc-by-nd: deriv: (creative commons )?attribution no ?deriv(s|atives)( [1-4] [05])?( international| unported)?
cc-by-nd: by: (cc|creative commons) by nd( [1-4] [05])?( international| unported)?
cc-by-sa: alike: (creative commons )?attribution share ?alike( [1-4] [05])?( international| unported)?
cc-by-sa: by: (cc|creative commons) by sa( [1-4] [05])?( international| unported)?
cc: creative: creative commons
cc0-1.0: cc0: cc0( 1 0)?( universal)?
cddl-1.0: cddl: cddl( 1 0)?
cddl-1.0: common: common development and distribution
cddl-1.1: cddl: cddl 1 1
cecill: cecill: cecill( [abc])?( 2 [01])?
cpal-1.0: attribution: common public attribution
cpl-1.0: common: common public( 1 0)?
ecl-2.0: ecl: ecl( 2 0)?
ecl-2.0: educational: educational community
efl-2.0: eiffel: eiffel forum
elastic-2.0: elastic: elastic( 2 0)?
epl-1.0: eclipse: eclipse public( version)? 1 0
epl-1.0: epl: epl( version)? v?1( 0)?
epl-2.0: eclipse: eclipse public( version)?( v?2)?( 0)?(?!( licen[sc]e)?( version)? v?1)
epl-2.0: epl: epl( version)?( v?2)?( 0)?(?!( version)? v?1)
eupl-1.1: eupl: eupl 1 1
eupl-1.2: eupl: eupl( 1 2)?(?! 1)
eupl-1.2: european: european union public
fair: fair: fair
fdl: free: (gnu )?free documentation
gpl-1.0: gpl: (gnu )?gpl( version)? v?1( 0)?
gpl-2.0: gpl: (gnu )?gpl( version)? v?2( 0)?|gplv2
gpl-3.0: gpl: (gnu )?gpl( version)? v?3( 0)?|gplv3
gpl: general: (gnu )?general public(?! licen[sc]e( version)? v?[123])
gpl: gpl: (gnu )?gpl
hpnd: historical: historical permission notice
imatix: imatix: imatix
ipl-1.0: ibm: ibm public
isc: isc: isc
lgpl-2.1: lgpl: (gnu )?lgpl( version)? v?2( 1)?|lgplv2
lgpl-3.0: lgpl: (gnu )?lgpl( version)? v?3( 0)?|lgplv3
lgpl: lesser: (gnu )?lesser general public(?! licen[sc]e( version)? v?[23])
lgpl: library: (gnu )?library general public
lgpl: lgpl: (gnu )?lgpl
lppl-1.3c: latex: latex project public
lppl-1.3c: lppl: lppl( 1 3c)?
lucent: lucent: lucent public
mit-0: attribution: mit no attribution
mit: mit: mit( x11)?
mit: expat: expat
mpl-1.1: mozilla: mozilla public( version)? 1 [01]
mpl-1.1: mpl: mpl( version)? v?1 [01]
mpl-2.0: mozilla: mozilla public( version)?( v?2)?( 0)?(?!( licen[sc]e)?( version)? v?1)
mpl-2.0: mpl: mpl( version)?( v?2)?( 0)?(?!( version)? v?1)
ms-pl: microsoft: microsoft public
ms-pl: ms: ms pl
ms-rl: microsoft: microsoft reciprocal
ms-rl: ms: ms rl
mulan: mulan: mulan (permissive|public)( software)?
ncsa: illinois: (university of )?illinois( ncsa)? open source
ncsa: ncsa: ncsa
odbl-1.0: odbl: odbl( 1 0)?
odbl-1.0: database: open (data commons )?(open )?database
odc-by: data: open data commons attribution
ofl-1.1: font: (sil )?open font( 1 1)?
ofl-1.1: ofl: (sil )?ofl( 1 1)?
openssl: openssl: openssl
osl-3.0: open: open software( 3 0)?
osl-3.0: osl: osl( 3 0)?
php: php: php( 3 0| 3 01)?
postgresql: postgresql: postgresql
psf-2.0: python: python( software foundation)?
qpl-1.0: public: q public
ruby: ruby: ruby
sspl-1.0: server: server side public
unicode: unicode: unicode
unlicense: unlicense: unlicense
upl-1.0: universal: universal permissive
upl-1.0: upl: upl( 1 0)?
vim: vim: vim
w3c: w3c: w3c( software)?
wtfpl: want: do what the fuck you want to public
wtfpl: wtfpl: wtfpl
x11: x11: x11
zlib: zlib: zlib( libpng)?
zpl: zope: zope public
"""

#: Priority and the phrase around a name; each name gives a rule for each phrase.
PHRASES = (
    (3, "spdx license identifier ({name})"),
    (2, "((licen[sc]ed|released|distributed|published|available|provided|shared) )+under (the )?(terms of )?(the )?({name}) licen[sc]e"),
    (2, "licen[sc]ed under (the )?(terms of )?(the )?({name})"),
    (1, "({name}) licen[sc]e"),
)

#: Licenses whose version follows the word "license": label, keyword, name, versions.
VERSIONED = (
    ("apache", "apache", "apache( software)?", ("1.0", "1.1", "2.0")),
    ("agpl", "affero", "(gnu )?affero general public", ("3.0",)),
    ("epl", "eclipse", "eclipse public", ("1.0", "2.0")),
    ("gpl", "general", "(gnu )?general public", ("1.0", "2.0", "3.0")),
    ("lgpl", "lesser", "(gnu )?lesser general public", ("2.1", "3.0")),
    ("mpl", "mozilla", "mozilla public", ("1.0", "1.1", "2.0")),
)

#: Rules without a name: label, keyword, priority, phrase.
OTHERS = (
    ("copyright", "copyright", 1, r"copyright( c)?( \d{4})+"),
    ("copyright", "copyright", 2, r"copyright( c)?( \d{4})+ all rights reserved"),
    ("proprietary", "proprietary", 2, "proprietary and confidential( copyright)?"),
    ("public-domain", "domain", 1, "public domain"),
    ("public-domain", "domain", 2, "(dedicated to|released into|placed in) the public domain"),
    *[(f"cc-by-{terms}".replace(" ", "-"), "cc", 1, f"cc by {terms}") for terms in ("nc", "nc nd", "nc sa", "nd", "sa")],
)

#: No rule matches a text without any of these.
_GATE = ("licen", "copyright", "reserved", "domain", "proprietary")

#: Stands where an "or" or "and" of an SPDX expression has just been read.
_IN_EXPRESSION = r"(?<=identifier#\d{1,9} [^ ]{1,40} " + "(?:[^ ]{1,40} )?" * 11 + r"(?:or|and)#\d{1,9} )"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_APART = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_APART_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _over_numbered(phrase: str) -> str:
    """The pattern for text in which '#' and its number follow each word."""
    phrase = phrase.replace(" ?", "(?:#NUMBER )?")  # an optional gap between words
    return "(?<![^ ])(?:" + phrase.replace("#NUMBER ", "\0").replace(" ", "\0").replace("\0", r"#\d+ ") + r")#\d+"


def rules() -> list[tuple[str, str, int, str]]:
    """Label, keyword, priority and pattern of every signature."""
    out = list(OTHERS)
    for line in NAMES.strip().splitlines():
        label, keyword, name = line.split(": ", 2)
        out += [(label, keyword, priority, phrase.replace("{name}", name)) for priority, phrase in PHRASES]
    for label, keyword, name, versions in VERSIONED:
        for version in versions:
            major, minor = version.split(".")
            full = f"{name} licen[sc]e( version)? v?{major}" + (f"( {minor}(?!\\d)|(?! \\d#))" if minor == "0" else f" {minor}")
            out += [(f"{label}-{version}", keyword, 1, full), (f"{label}-{version}", keyword, 2, f"under (the )?(terms of )?(the )?{full}")]
    return [(label, keyword, priority, _over_numbered(phrase)) for label, keyword, priority, phrase in out] + _expression_rules()


def _expression_rules() -> list[tuple[str, str, int, str]]:
    """Further licenses of an SPDX expression, as in "MIT OR Apache-2.0"."""
    names = [line.split(": ", 2) for line in NAMES.strip().splitlines()]
    also = r"(?<![^ ])(?:or|and)#\d+ (?={name}){place}{name}"
    return [(label, "spdx", 3, also.format(name=_over_numbered(f"({name})"), place=_IN_EXPRESSION)) for label, _, name in names]


def _rule_table() -> Column:
    kind = "array<struct<label: string, keyword: string, priority: int, pattern: string>>"
    return F.array(*[F.struct(F.lit(a), F.lit(b), F.lit(c), F.lit(d)) for a, b, c, d in rules()]).cast(kind)


def _places(text: Column, pattern: Column) -> Column:
    """First and last word of every match."""
    def place(match: Column) -> Column:
        return F.struct(F.regexp_extract(match, r"#(\d+)", 1).cast("long").alias("first"),
                        F.regexp_extract(match, r"#(\d+)$", 1).cast("long").alias("last"))
    return F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def _standing(found: Column) -> Column:
    """Labels and highest priority of the detections that no other one suppresses.

    found: structs of first, -last, -priority and label, sorted, so that whatever lies around
    a detection comes before it.  The state keeps how far detections of each priority reach.
    """
    start = F.struct(*[F.lit(-1).cast("long").alias(f"reach{p}") for p in (1, 2, 3)],
                     F.lit(0).alias("priority"), F.array().cast("array<string>").alias("labels"))

    def step(state: Column, found: Column) -> Column:
        last, priority = -found["back"], -found["rank"]
        reach = {p: state[f"reach{p}"] for p in (1, 2, 3)}
        hidden = F.greatest(reach[3], F.when(priority <= 2, reach[2]), F.when(priority <= 1, reach[1])) >= last
        return F.struct(
            *[F.when(priority == p, F.greatest(reach[p], last)).otherwise(reach[p]).alias(f"reach{p}") for p in (1, 2, 3)],
            F.when(hidden, state["priority"]).otherwise(F.greatest(state["priority"], priority)).alias("priority"),
            F.when(hidden, state["labels"]).otherwise(F.array_union(state["labels"], F.array(found["label"]))).alias("labels"))
    return F.aggregate(found, start, step)


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text).

    n_words; n_base, first_word and last_word: how many base phrases there are and where the
    first and last one start (null without any); base_labels; rule_labels: labels of the
    signature rules; score: 1 for a machine-readable license tag, 2/3 for a grant, 1/3 for a
    mere mention, 0 for nothing.  Null texts have no words.  Repeated rows give repeated
    results; further columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.lower(text)
    gate = F.lit(False)
    for stem in _GATE:
        gate = gate | F.contains(lower, F.lit(stem))
    gate = gate | (F.contains(lower, F.lit("cc")) & F.contains(lower, F.lit("by")))
    plain = F.when(gate, F.translate(text, _UPPER, _UPPER.lower()))
    numbered = F.array_join(F.transform(F.filter(F.split("plain", _APART), lambda w: w != ""),
                                        lambda w, i: F.concat(w, F.lit("#"), i.cast("string"))), " ")
    edges = (F.element_at("parts", 1) == "").cast("int") + (F.element_at("parts", -1) == "").cast("int")
    scanned = (docs.select(F.col("doc_id").cast("long"), F.split(text, _APART_ANY_CASE).alias("parts"), plain.alias("plain"))
               .select("doc_id", F.greatest(F.size("parts") - edges, F.lit(0)).cast("long").alias("n_words"), "plain")
               .select("doc_id", "n_words", F.when(F.col("plain").isNotNull(), numbered).alias("numbered")))

    none = F.array().cast("array<struct<first: long, last: long>>")
    base = F.struct(*[F.coalesce(_places(F.col("numbered"), F.lit(_over_numbered(phrase))), none).alias(label) for phrase, label in BASE.items()])
    tried = F.filter(_rule_table(), lambda r: F.contains(F.col("numbered"), r["keyword"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(
        _places(F.col("numbered"), r["pattern"]),
        lambda at: F.struct(at["first"].alias("first"), (-at["last"]).alias("back"), (-r["priority"]).alias("rank"), r["label"].alias("label")))))
    scanned = scanned.select("doc_id", "n_words", base.alias("base"), _standing(F.array_sort(found)).alias("rules"))

    starts = F.transform(F.flatten(F.array(*[F.col(f"base.`{label}`") for label in BASE.values()])), lambda at: at["first"])
    base_labels = F.filter(F.array(*[F.when(F.size(F.col(f"base.`{label}`")) > 0, F.lit(label)) for label in BASE.values()]), lambda x: x.isNotNull())
    priority = F.greatest(F.coalesce("rules.priority", F.lit(0)), F.when(F.size("starts") > 0, 1).otherwise(0))
    return (scanned.select("doc_id", "n_words", "rules", starts.alias("starts"), F.array_sort(base_labels).alias("base_labels"))
            .select("doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
                    F.array_min("starts").alias("first_word"), F.array_max("starts").alias("last_word"), "base_labels",
                    F.coalesce(F.array_sort("rules.labels"), F.array().cast("array<string>")).alias("rule_labels"),
                    (priority / 3).alias("score")))


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Scan all documents; labels are given as lists joined by commas."""
    found = license_scan(spark.read.parquet(f"{root}/documents.parquet"))
    labels = F.array_sort(F.array_union("base_labels", "rule_labels"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join(labels, ",").alias("labels"), "score")
