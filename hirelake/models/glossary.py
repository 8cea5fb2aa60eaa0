"""Standardize occupation names using a user-extensible glossary."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.text import without_accents, words
from hirelake.operators.frames import filter_not_null, get_latest_records, union_all
from hirelake.operators.joins import lookup_join

# Maps each standard word to its abbreviations, synonyms and translations, with accents removed.
STANDARD_WORDS = {
    "accountant": ("comptable", "buchhalter", "boekhouder", "contador"),
    "administrator": ("admin", "administrateur", "administrador", "beheerder"),
    "advisor": ("adviser", "conseiller", "adviseur", "asesor"),
    "analyst": ("analyste", "analist", "analista"),
    "assistant": ("asst", "assistent", "asistente", "assistente"),
    "consultant": ("berater", "consultor"),
    "data": ("donnees", "daten", "datos", "dados"),
    "electrician": ("electricien", "elektriker", "elektricien", "electricista"),
    "engineer": (
        "developer",
        "dev",
        "programmer",
        "ingenieur",
        "ingeniero",
        "engenheiro",
        "developpeur",
        "entwickler",
        "ontwikkelaar",
        "desarrollador",
        "エンジニア",
    ),
    "manager": ("mgr", "responsable", "leiter", "gerente"),
    "mechanic": ("mecanicien", "mechaniker", "monteur", "mecanico"),
    "nurse": (
        "infirmier",
        "infirmiere",
        "krankenpfleger",
        "krankenschwester",
        "verpleegkundige",
        "enfermero",
        "enfermera",
    ),
    "operations": ("ops", "operaciones", "operacoes"),
    "pharmacist": ("pharmacien", "apotheker", "farmaceutico"),
    "recruiter": ("recruteur", "reclutador"),
    "registered": ("diplome", "diplomee", "gediplomeerd", "titulado", "titulada"),
    "representative": ("rep", "representant", "representante", "vertegenwoordiger"),
    "sales": ("ventes", "vertrieb", "vertriebs", "verkoop", "ventas", "vendas"),
    "software": ("logiciel",),
    "teacher": ("enseignant", "lehrer", "leraar", "profesor"),
    "technician": ("technicien", "techniker", "technicus", "tecnico"),
    "welder": ("soudeur", "schweisser", "schweißer", "lasser", "soldador"),
}
LINKING_WORDS = ("of", "de", "des", "du", "en", "van")

# Compound splitting: allowed head (suffix) lengths and the minimum modifier (prefix) length.
_HEAD_LENGTHS = range(5, 25)
_MIN_MODIFIER_LENGTH = 4


def standardize_occupations(
    occupations: DataFrame, glossary: DataFrame | None = None
) -> DataFrame:
    """Return each distinct ``occupation`` with its sorted, standardized words as ``wording``.

    A compound that ends in a known word, such as "softwareentwickler", is split in two. Entries in
    ``glossary`` map a ``word`` to its ``standard_word`` and override the built-in ones.
    """
    merged_glossary = _merge_glossary_entries(occupations.sparkSession, glossary)
    tokens = words(without_accents(F.col("occupation")))
    content_tokens = F.array_except(tokens, F.lit([*LINKING_WORDS]))
    word = F.col("word")
    word_length = F.length("word")
    head_lengths = F.filter(
        F.lit([*_HEAD_LENGTHS]),
        lambda length: length <= word_length - _MIN_MODIFIER_LENGTH,
    )
    splits = (
        occupations.select("occupation", F.explode_outer(content_tokens).alias("word"))
        .withColumn("cut", F.explode(F.array_append(head_lengths, word_length)))
        .withColumns(
            {
                "head": F.right(word, "cut"),
                "modifier": F.left(word, word_length - F.col("cut")),
            }
        )
    )
    parts = ("modifier", "head")
    for part in parts:
        splits = lookup_join(
            splits, merged_glossary.toDF(part, f"standard_{part}"), [part]
        )
    best_splits = get_latest_records(
        splits, ["occupation", "word"], [F.isnotnull("standard_head"), "cut"]
    )
    standard_parts = F.concat_ws(
        " ", *(F.coalesce(f"standard_{part}", part) for part in parts)
    )
    standard_tokens = words(F.array_join(F.collect_list(standard_parts), " "))
    wording = F.array_join(F.sort_array(standard_tokens), " ")
    return best_splits.groupBy("occupation").agg(wording.alias("wording"))


def _merge_glossary_entries(
    spark: SparkSession, overrides: DataFrame | None
) -> DataFrame:
    pairs = [
        (variant, word)
        for word, variants in STANDARD_WORDS.items()
        for variant in (word, *variants)
    ]
    table = pa.table(
        list(map(list, zip(*pairs, strict=True))), ["word", "standard_word"]
    )
    built_in = spark.createDataFrame(table).withColumn("own", F.lit(False))
    if overrides is not None:
        normalized = (
            without_accents(F.lower(name)).alias(name) for name in table.column_names
        )
        overrides = filter_not_null(overrides, *table.column_names).select(
            *normalized, F.lit(True).alias("own")
        )
    return get_latest_records(
        union_all([built_in, overrides]), ["word"], ["own", "standard_word"]
    ).drop("own")
