"""Personal data and secrets replaced by surrogates of the same type and form.

A surrogate is derived from its entity by a keyed hash, so one entity reads
the same wherever it stands. Letters stay letters of their case, digits stay
digits, addresses stay addresses; names keep the gender that their title
shows, and their script. All name words after a title are replaced, and so is
every other mention of them in the same text; initials stay. Surrogates are checked against each other and
against all real entities, and those that meet are derived anew, so different
entities stay different. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.text import documents, free_name, stored

_WOMEN = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа"
_MEN = "Mr|Herr|Monsieur|Señor|Sr|г-н"
_NAME = r"\p{Lu}[\p{L}\p{M}]*+(?:['’]\p{Lu}[\p{L}\p{M}]*+)*+"
_PARTICLES = 2 * r"(?:(?:von|van|der|den|de|del|la|le|du|di|da|al|bin) )?"
_NAMES = rf"{_NAME}(?:(?:\.? {_PARTICLES}|-)(?<!\p{{L}}{{2}}\. ){_NAME})*+"  # a point stands after initials only


def _after(titles: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}])(?:{titles})\.? {_PARTICLES}"


PATTERNS = {
    "email": r"(?<![\p{L}\p{N}])[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@[A-Za-z0-9][A-Za-z0-9.-]{0,250}\.[A-Za-z]{2,24}",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}+|[A-Z]{4}[0-9A-Z]{16}|(?:sk|ghp|pk)[_-][0-9A-Za-z_-]{20,}+)(?![\p{L}\p{N}])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<!\d)(?:\d{4}[ -]?){3}\d{4}(?!\d)",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3,4}[ .-]\d{3,4}(?!\d)",
    "woman": rf"(?=\p{{Lu}})(?<={_after(_WOMEN)}){_NAMES}",
    "man": rf"(?=\p{{Lu}})(?<={_after(_MEN)}){_NAMES}",
    "mention": rf"(?<![\p{{L}}\p{{N}}])(?!(?:{_WOMEN}|{_MEN})(?!\p{{L}})){_NAME}",
}
# With tests in front that turn most positions of a text away at once.
FORMAL, NAMED = ("|".join(f"{test}(?:{'|'.join(PATTERNS[kind] for kind in kinds)})" for test, kinds in tests) for tests in (
    [(r"(?<![\p{L}\p{N}])", ("email", "secret")), (r"(?=[\d+(])", ("address", "card", "phone"))],
    [(r"(?=\p{Lu})", ("woman", "man", "mention"))]))
ANY = f"{FORMAL}|{NAMED}"
_BETWEEN_NAMES = r"(?<=[ .-])|(?=[ .-])"
_LATIN = ("ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pu", "ra", "se", "ti", "vo", "wa", "ze")
_CYRILLIC = ("ба", "де", "фи", "го", "ху", "ка", "ле", "ми", "но", "пу", "ра", "се", "ти", "во", "ва", "зе")


def kind_of(entity: Column) -> Column:
    """The type of a found entity; a name's gender comes from ``woman``, which the caller has seen before it."""
    kind = F.lit("name")
    for name in ("phone", "card", "address", "secret", "email"):
        kind = F.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def surrogate(entity: Column, kind: Column, woman: Column, attempt: Column, key: str) -> Column:
    """The entity's surrogate under ``key``; another one for each ``attempt``."""
    material = F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), woman.cast("string"), entity)
    stream = F.concat(F.sha2(F.concat(F.lit("a"), material), 512), F.sha2(F.concat(F.lit("b"), material), 512))

    def drawn(position: Column, size: int) -> Column:
        """A number below ``size`` from the four hex digits at ``position`` of the key stream."""
        return F.pmod(F.conv(F.substring(stream, F.pmod(position * 3, F.lit(250)) + 1, F.lit(4)), 16, 10).cast("int"), F.lit(size))

    def letter(char: Column, position: Column) -> Column:
        def pick(letters: str) -> Column:
            return F.substring(F.lit(letters), drawn(position, len(letters)) + 1, F.lit(1))
        return (F.when(char.rlike("[0-9]"), pick("0123456789"))
                .when((kind == "secret") & char.rlike("[a-f]"), pick("abcdef"))
                .when(char.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшэюя"))
                .when(char.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                .when(char.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz")).otherwise(char))

    def spelled(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), letter), "")

    def name(syllables: tuple[str, ...], endings: tuple[str, str]) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.lit(3) + attempt), lambda i: F.element_at(
            F.array(*map(F.lit, syllables)), drawn(i, len(syllables)) + 1))
        return F.initcap(F.concat(F.array_join(parts, ""), F.when(woman, endings[0]).otherwise(endings[1])))

    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (drawn(i, 254) + 1).cast("string"))
    return (F.when(kind == "address", F.array_join(octets, "."))
            .when(kind == "email", F.concat(spelled(F.substring_index(entity, "@", 1)), F.lit("@"),
                                            spelled(F.regexp_extract(entity, r"@(.*)\.[A-Za-z]+$", 1)),
                                            F.regexp_extract(entity, r"(\.[A-Za-z]+)$", 1)))
            .when(kind != "name", spelled(entity))
            .when(entity.rlike(r"\p{IsCyrillic}"), name(_CYRILLIC, ("на", "н"))).otherwise(name(_LATIN, ("na", "n"))))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(entity, woman, surrogate) for distinct ``entities`` (entity, woman): no two alike, and none that is itself an entity."""
    table = entities.select("entity", "woman", kind_of(F.col("entity")).alias("kind"), F.lit(0).alias("attempt"))
    while True:
        named = stored(table.withColumn("surrogate", surrogate(
            F.col("entity"), F.col("kind"), F.col("woman"), F.col("attempt"), key)), "surrogates")
        # The first entity of those that met keeps the surrogate; none keeps one that is a real entity.
        first = named.groupBy("surrogate").agg(F.min("entity").alias("first"))
        real = named.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real")).distinct()
        checked = (named.join(first, "surrogate").join(real, "surrogate", "left")
                   .withColumn("met", F.col("real").isNotNull() | (F.col("first") != F.col("entity"))))
        if checked.where("met").isEmpty():
            return named.select("entity", "woman", "surrogate")
        table = checked.select("entity", "woman", "kind", (F.col("attempt") + F.col("met").cast("int")).alias("attempt"))


def replace_entities(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced; ``count`` names a column for the number of replacements.

    Texts without any, null and empty ones included, stay as they are. Rows
    with equal texts get equal results.
    """
    body, row, swaps = F.col(f"`{text}`"), free_name(docs, "text_hash"), free_name(docs, "swaps")
    hashed = F.sha2(body, 256)

    def all_of(pattern: str) -> Column:
        return F.regexp_extract_all(body, F.lit(pattern), F.lit(0))

    def names(kind: str) -> Column:
        words = F.flatten(F.transform(all_of(PATTERNS[kind]), lambda found: F.split(found, _BETWEEN_NAMES)))
        return F.transform(F.filter(words, lambda word: word.rlike(r"^\p{Lu}.")), lambda word: F.struct(
            word.alias("entity"), F.lit(kind == "woman").alias("woman")))

    formal = F.transform(all_of(FORMAL), lambda found: F.struct(found.alias("entity"), F.lit(False).alias("woman")))
    found = stored(docs.select(hashed.alias(row), F.explode(F.array_distinct(F.concat(formal, names("woman"), names("man")))).alias("at"))
                   .select(row, "at.entity", "at.woman").distinct(), "entities")
    table = surrogate_table(found.select("entity", "woman").distinct(), key)
    maps = found.join(table, ["entity", "woman"]).groupBy(row).agg(F.map_from_entries(F.collect_set(F.struct(
        F.concat(F.col("woman").cast("string"), "entity"), "surrogate"))).alias(swaps))
    joined = docs.withColumn(row, hashed).join(maps, row, "left")

    def swapped(before: Column, entity: Column) -> Column:
        """The parts of a found entity; a name without a title takes the surrogate of either gender."""
        woman = F.substring(before, -30, 30).rlike(f"{_after(_WOMEN)}$")

        def swap(part: Column) -> Column:
            return F.coalesce(F.element_at(swaps, F.concat(woman.cast("string"), part)),
                              F.element_at(swaps, F.concat((~woman).cast("string"), part)))
        whole = swap(entity)
        return F.when(whole.isNotNull(), F.array(F.struct(whole.alias("text"), F.lit(1).alias("n")))).otherwise(
            F.transform(F.split(entity, _BETWEEN_NAMES), lambda part: F.struct(
                F.coalesce(swap(part), part).alias("text"), swap(part).isNotNull().cast("int").alias("n"))))

    between, entities = F.split(body, ANY, -1), all_of(ANY)
    pieces = F.flatten(F.zip_with(between, entities, lambda a, b: F.concat(
        F.array(F.struct(a.alias("text"), F.lit(0).alias("n"))), F.when(b.isNotNull(), swapped(a, b)).otherwise(F.array()))))
    joined = joined.withColumn(swaps, F.when(F.col(swaps).isNotNull(), pieces))
    new = F.when(F.col(swaps).isNull(), body).otherwise(F.array_join(F.col(f"{swaps}.text"), ""))
    extra = [F.coalesce(F.aggregate(f"{swaps}.n", F.lit(0), lambda total, n: total + n), F.lit(0)).alias(count)] if count else []
    return joined.select(*(new.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns), *extra)


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced, and the number of replacements."""
    return replace_entities(documents(spark, root).select("doc_id", "text"), "corpus-surrogates", count="n_replaced")
