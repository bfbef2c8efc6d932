"""Replace personal data by keyed surrogates of the same type and form.

Found are e-mail addresses, phone numbers, IPv4 addresses, payment card and
social security numbers, long hexadecimal credentials, and people. People are
known by a table of given names, with the surname behind them, and by titles and
phrases that precede a name; what names a person once in a text is replaced
wherever it stands in that text. The same entity gets the same surrogate in every
document, whatever its punctuation or capitals, and different entities get
different ones: surrogates are drawn from a keyed hash, those that meet another
surrogate or an original are drawn anew.

All of it is DataFrame operations. Only texts with entities are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airsift.llm.given_names import ALSO_WORDS, GIVEN_NAMES
from airsift.session import materialize

_WORD = "[A-Za-z0-9_]"
#: All are tried in this order where a word starts, those for capitals only at capitals, to keep the search fast.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": rf"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!{_WORD}|\.\d)",
    "phone": rf"(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}(?!{_WORD})|\+\d{{10,14}}(?!{_WORD})",
    "ssn": rf"(?<!-)\d{{3}}-\d{{2}}-\d{{4}}(?!{_WORD}|-)",
    "card": rf"\d{{4}}(?: ?\d{{4}} ?\d{{4}} ?|-\d{{4}}-\d{{4}}-)\d{{1,7}}(?!{_WORD})",
    "credential": rf"(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])(?:[0-9A-Fa-f]{{8}}){{4,16}}(?!{_WORD})",
}
_NUMBERS = rf"(?<!{_WORD})(?:{'|'.join(PATTERNS.values())})"

_CAPITAL = r"(?:\p{Lu}['’])?+\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)*+"
_TITLES = (
    "Mr Mrs Ms Miss Mx Dr Prof Professor Doctor Sir Lord Lady Herr Herrn Frau Monsieur Madame Mademoiselle Mme Mlle "
    "Señor Señora Señorita Sr Sra Srta Don Doña Господин Госпожа"
).split()
#: What precedes a name without being a capitalised word itself.
_PHRASES = r"(?:name is|Name ist|heiße|appelle|llamo|nombre es|зовут|господин|госпожа|г-н|г-жа|M\.)"
_PARTICLES = "(?:von|van|zu|zur|der|den|de|del|della|di|da|du|des|la|las|los|le|ter|y|e)"
#: Capitalised words that are no surname, even behind a given name.
_NO_SURNAMES = [*_TITLES, *(
    "A An And Are As At But By For From Has He Her His How I If In Is It Its My No Not Of On Or Our She So That The Their Then There They "
    "This To Was We What When Where Who Why With You Aber Als Am Auf Aus Bei Das Dem Den Der Des Die Ein Eine Er Es Für Ich Ihr Im Ist Mit "
    "Nach Sie Und Von Was Wer Wie Wir Zu Au Aux Ce Cette Dans De Du Elle En Est Et Il Ils Je La Le Les Ne Nous On Ou Par Pas Pour Que Qui Sa Son Sur "
    "Tu Un Une Vous Al Con Del El Ella Ellos Esta Este Las Lo Los Mi No Para Pero Por Se Si Su Una Y Yo В И Из К На Не Но О Он Она Они По С У Что Это Я"
).split()]
_NAME = rf"{_CAPITAL}(?:-{_CAPITAL})*+"
_LED = rf"(?<!\p{{L}})(?:{_PHRASES}|(?:{'|'.join(_TITLES)})\.?) (?=\p{{Lu}})"
#: Capitalised words in a row, with initials and particles between them.
_RUN = (
    rf"(?<![\p{{L}}\d_])(?:{_PHRASES} )?+(?:\p{{Lu}}\. ?)*+{_NAME}"
    rf"(?:(?:(?<=(?<!\p{{L}})(?:{'|'.join(_TITLES)}))\.)?+ (?:\p{{Lu}}\. ?|{_PARTICLES} )*+{_NAME})*+"
)
#: All places that may change: those of ``PATTERNS``, and every capitalised word.
_ANY = rf"(?<!{_WORD})(?:{'|'.join(PATTERNS.values())}|(?<!\p{{L}}){_CAPITAL}(?!\p{{L}}|[A-Za-z0-9._%+-]*+@))"


def given_names(spark: SparkSession) -> DataFrame:
    """The built-in table of given names: (name, script, gender, also_word)."""
    groups = [
        F.struct(F.lit(script).alias("script"), F.lit(gender).alias("gender"), F.lit(word).alias("also_word"), F.lit(" ".join(names.split())).alias("names"))
        for word, table in ((False, GIVEN_NAMES), (True, ALSO_WORDS)) for (script, gender), names in table.items()
    ]
    return spark.range(1).select(F.inline(F.array(*groups))).select(F.explode(F.split("names", " ")).alias("name"), "script", "gender", "also_word")


def _people(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(text_key, kind, value) for the words that name people in ``texts`` (text_key, text)."""
    plain = F.regexp_replace(F.regexp_replace("run", rf"^{_PHRASES} ", "Mr "), rf"(?<= |^)(?:\p{{Lu}}\. ?|{_PARTICLES} )+", "")
    runs = texts.select("text_key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_RUN), F.lit(0)))).alias("run"))
    runs = runs.select("text_key", F.split(F.translate(plain, ".", ""), " ").alias("words"))
    words = runs.select("text_key", F.inline(F.transform("words", lambda w, i: F.struct(
        w.alias("value"), F.get("words", i - 1).alias("before"),
        F.coalesce(F.get("words", i - 1).isin(_TITLES) | F.get("words", i - 2).isin(_TITLES), F.get("words", i - 1).isin(_TITLES), F.lit(False)).alias("led"),
        F.coalesce(~F.get("words", i + 1).isin(_NO_SURNAMES), F.lit(False)).alias("followed"),
    )))).where(~F.col("value").isin(_NO_SURNAMES))
    words = words.withColumns({"head": F.substring_index("value", "-", 1), "head_before": F.substring_index("before", "-", 1)})
    own = names.select(F.col("name").alias("head"), F.col("also_word").alias("own_word"))
    last = names.select(F.col("name").alias("head_before"), F.lit(True).alias("behind_given"))
    named = words.join(own, "head", "left").join(last, "head_before", "left").where("led OR behind_given OR NOT own_word OR own_word AND followed")
    parts = named.select("text_key", F.explode(F.split("value", "-")).alias("value")).distinct()
    given = names.select(F.col("name").alias("value"), F.lit("given").alias("kind"))
    return parts.join(given, "value", "left").select("text_key", F.coalesce("kind", F.lit("surname")).alias("kind"), "value")


def _kind(value: Column) -> Column:
    """Which pattern a found value belongs to; what follows or precedes it no longer matters."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (
        F.when(F.contains(value, F.lit("@")), "email")
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
        .when(value.rlike(r"^[0-9A-Fa-f]{32,}$"), "credential")
        .when(value.rlike(r"^\d[\d -]+$") & (digits >= 13), "card")
        .otherwise("phone")
    )


def _entity(kind: Column, value: Column) -> Column:
    """What makes two values the same entity: numbers without punctuation, addresses and credentials in lower case."""
    return F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(value, "[^0-9]", "")).when(kind.isin("email", "credential"), F.lower(value)).otherwise(value)


def _redrawn(value: Column, digest: Column) -> Column:
    """Every digit and letter replaced by one of its own sort, as the hexadecimal ``digest`` says."""
    hexadecimal = "0123456789abcdef"

    def one(c: Column, i: Column) -> Column:
        h = F.substring(digest, i % 64 + 1, F.lit(1))
        return (
            F.when(c.rlike("[0-9]"), F.translate(h, hexadecimal, "0123456789012345"))
            .when(c.rlike("[a-z]"), F.translate(h, hexadecimal, "bcdfghklmnprstvz"))
            .when(c.rlike("[A-Z]"), F.translate(h, hexadecimal, "BCDFGHKLMNPRSTVZ"))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _draw(key: str, attempt: int) -> Column:
    """The surrogate of (kind, entity) at the given attempt.

    Surnames and e-mail addresses grow with each attempt, so there are always more of them than entities.
    """
    kind, entity = F.col("kind"), F.col("entity")
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, F.lit(str(attempt))), 256)
    number = _redrawn(entity, digest)

    def byte(k: int) -> Column:
        return F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int")

    def syllables(script: list[str]) -> Column:
        return F.concat(*(F.element_at(F.array(*map(F.lit, script)), byte(k) % len(script) + 1) for k in range(min(3 + attempt, 32))))

    latin = syllables("ba ber den dor fal gan hal ken lan mar nor pel ros sel tam vin".split())
    cyrillic = F.concat(syllables("ба вел гор дам жар зим кор лен мир нор пол рад сав тим фед чер".split()),
                        F.when(entity.endswith("а"), "ова").otherwise("ов"))
    # Cards keep their first digit, and get the last one that makes the checksum as right or wrong as it was.
    begun = F.concat(F.substring(entity, 1, 1), F.substring(number, F.lit(2), F.length(entity) - 2))
    whole = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(begun, d.cast("string")))
    card = F.get(F.filter(whole, lambda c: F.call_function("luhn_check", c) == F.call_function("luhn_check", entity)), F.lit(0))
    own, domain = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    last = F.substring_index(domain, ".", -1)
    longer = F.translate(F.substring(digest, 1, attempt), "0123456789abcdef", "bcdfghklmnprstvz")
    email = F.concat(_redrawn(own, digest), longer, F.lit("@"), _redrawn(F.substring_index(domain, ".", 1), F.reverse(digest)),
                     F.lit(".example."), F.when(last.isin("com", "org", "net"), last).otherwise("com"))
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", F.concat_ws(".", 1 + byte(0) % 223, byte(1), byte(2), 1 + byte(3) % 254))
        # The country code stays.
        .when(kind == "phone", F.concat(F.expr("substring(entity, 1, length(entity) - 10)"),
                                        F.substring(number, F.greatest(F.length(entity) - 9, F.lit(1)), F.lit(10))))
        .when(kind == "card", card)
        .when(kind == "credential", F.rpad(F.substring(F.concat(digest, F.reverse(digest)), F.lit(1), F.length(entity)), F.length(entity), "0"))
        .when(kind == "surname", F.initcap(F.when(entity.rlike(r"^\p{IsCyrillic}"), cyrillic).otherwise(latin)))
        .otherwise(number)
    )


def _other_names(names: DataFrame, key: str) -> DataFrame:
    """Each given name's successor among those of its script and gender, in keyed order: no two share one, none keeps its own."""
    order = Window.partitionBy("script", "gender").orderBy(F.sha2(F.concat_ws("|", F.lit(key), "name"), 256))
    first = F.first("name").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return names.select(F.col("name").alias("entity"), F.coalesce(F.lead("name").over(order), first).alias("surrogate"))


def draw_surrogates(entities: DataFrame, key: str, names: DataFrame | None = None) -> DataFrame:
    """(kind, entity, surrogate) for distinct (kind, entity): surrogates of a kind differ from each other and from all entities."""
    entities = materialize(entities.select("kind", "entity").distinct(), "entities")
    names = given_names(entities.sparkSession) if names is None else names
    settled = entities.where("kind = 'given'").join(_other_names(names, key), "entity").select("kind", "entity", "surrogate")
    left, attempt = entities.where("kind != 'given'"), 0
    originals = entities.withColumnRenamed("entity", "surrogate")
    while True:
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("entity")) == 1
        drawn = left.withColumn("surrogate", _draw(key, attempt)).withColumn("first", first)
        free = drawn.where("first").drop("first").join(originals, ["kind", "surrogate"], "left_anti")
        free = free.join(settled, ["kind", "surrogate"], "left_anti") if attempt else free
        settled = materialize(settled.unionByName(free), "surrogates")
        left = materialize(left.join(settled, ["kind", "entity"], "left_anti"), "entities")
        if left.isEmpty():
            return settled
        attempt += 1


def _in_form(value: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate with the punctuation, for numbers, or the capitals, for credentials, of the place it stands in."""
    def one(c: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(c.rlike("[0-9]"), F.substring(surrogate, nth, F.lit(1))).otherwise(c)

    def capital(c: Column, i: Column) -> Column:
        other = F.substring(surrogate, i + 1, F.lit(1))
        return F.when(c.rlike("[A-F]"), F.upper(other)).otherwise(other)

    filled = F.array_join(F.transform(F.split(value, ""), one), "")
    mixed = F.array_join(F.transform(F.split(value, ""), capital), "")
    cased = F.when(value == F.lower(value), surrogate).when(value == F.upper(value), F.upper(surrogate)).otherwise(mixed)
    return F.when(kind.isin("phone", "card", "ssn"), filled).when(kind == "credential", cased).otherwise(surrogate)


def replace_personal_data(documents: DataFrame, key: str, names: DataFrame | None = None) -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``n_replaced``, the number of places changed.

    ``key`` is the secret that the surrogates depend on. Null texts stay null,
    texts without entities stay as they are, both with 0 places; repeated rows
    are changed alike. A column ``n_replaced`` in ``documents`` is replaced.
    ``names`` replaces the built-in table of given names, and has its columns
    and each name once.
    """
    documents = documents.drop("n_replaced")
    columns, text = documents.columns, F.col("text")
    names = given_names(documents.sparkSession) if names is None else names
    texts = documents.where("text IS NOT NULL").select(F.md5(text).alias("text_key"), "text")
    numbers = texts.select("text_key", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(_NUMBERS), F.lit(0)))).alias("value"))
    found = numbers.select("text_key", _kind(F.col("value")).alias("kind"), "value").unionByName(_people(texts, names))
    found = materialize(found.withColumn("entity", _entity(F.col("kind"), F.col("value"))), "places")
    new = _in_form(F.col("value"), F.col("kind"), F.col("surrogate"))
    changes = (
        found.join(draw_surrogates(found, key, names), ["kind", "entity"])
        .groupBy("text_key").agg(F.map_from_entries(F.collect_set(F.struct("value", new.alias("new")))).alias("new"))
    )
    # People are found by a given name or by what precedes them, so other texts need no join.
    given = found.where("kind = 'given'").agg(F.collect_set("value")).scalar()
    capitals = F.regexp_extract_all(text, F.lit(_CAPITAL), F.lit(0))
    has = F.coalesce(text.rlike(_NUMBERS) | text.rlike(_LED) | F.arrays_overlap(capitals, given), F.lit(False))
    between, places = F.split(text, _ANY, -1), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    with_changes = documents.where(has).withColumn("text_key", F.md5(text)).join(changes, "text_key", "left")
    with_changes = with_changes.withColumn("places", F.when(F.col("new").isNotNull(), places))
    filled = F.transform("places", lambda p: F.coalesce(F.try_element_at("new", p), p))
    changed = F.array_join(F.zip_with(between, filled, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    count = F.size(F.filter("places", lambda p: F.try_element_at("new", p).isNotNull()))
    with_changes = with_changes.withColumns({
        "n_replaced": F.when(F.col("new").isNull(), 0).otherwise(count), "text": F.when(F.col("new").isNull(), text).otherwise(changed),
    }).select(*columns, "n_replaced")
    return documents.where(~has).withColumn("n_replaced", F.lit(0)).unionByName(with_changes)


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "airsift") -> DataFrame:
    """Every document with its personal data replaced."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(documents, key)
