"""Gender, category, brand and JSON normalisation against hand-worked cases."""

from pyspark.sql import functions as F

from kicksnap.functions import normalize as N
from kicksnap.functions import variant as V

GENDER_CASES = [
    ('["Women"]', "adult", "women-shoes", "women", "women"),
    ("Men", "adult", "men-shoes", "men", "men"),
    ('["men","women"]', "adult", "men-shoes", "men", "unisex"),
    ("[]", "Older Kids", "older-kids-shoes", "kids", "kids"),
    (None, "Baby & Toddler", "baby-toddlers-shoes", "kids", "kids"),
    ("women", "little kids", "little-kids-shoes", "women", "women"),
    (None, None, "men-shoes", "men", "unisex"),
    ("female", "youth", "men-shoes", "men", "female"),
    ("", "adult", "men-shoes", "men", ""),
    ("['men']", "adult", "men-shoes", "men", "['men']"),
]


def test_gender_and_category(spark):
    df = spark.createDataFrame([c[:2] for c in GENDER_CASES], "gender string, age_group string")
    df = df.withColumn("gender_norm", N.collapse_gender(N.parse_gender("gender")))
    df = df.withColumn("category", N.shoe_category("age_group", "gender_norm"))
    rows = df.select("gender", "age_group", "category", N.size_group().alias("grp"),
                     N.fill_gender().alias("g")).collect()
    assert [(r["category"], r["grp"], r["g"]) for r in rows] == [c[2:] for c in GENDER_CASES]


def test_brand_from_url(spark):
    cases = [
        ("https://WWW.NIKE.example/p/", None, "nike"),
        ("https://www.adidas.example/p/", None, "adidas"),
        ("https://atmos.ph/collections/new-balance/x", None, "newbalance"),
        ("https://worldbalance.example/p/", None, "worldbalance"),
        ("https://www.asics.example/p/", None, "asics"),
        ("https://www.hoka.example/p/", None, "hoka"),
        ("https://nike.example/p/", "Brand 17", "brand17"),
        ("https://nike.example/p/", None, None),
        (None, "NEW BALANCE ", "newbalance"),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "url string, brand string")
    assert [r[0] for r in df.select(N.resolve_brand()).collect()] == [c[2] for c in cases]


def test_json_shapes(spark):
    # made-up attribute texts covering every container shape
    cases = [
        ('{"sizes":["L","US 9","US 9",""],"color":"red"}', ["L", "US 9", "US 9"], "sizes"),
        ('{"sizes":[{"label":"L","size":"US 5"}]}', ["L"], "sizes"),
        ('{"variants":[{"label":"","size":"L"}]}', ["L"], "variants"),
        ('{"extra":"{\\"sizes\\":[\\"L\\"]}"}', ["L"], "nested"),
        ('{"sizes":[42,9]}', ["42", "9"], "sizes"),
        ('{"sizes":[],"variants":[{"size":"L"}]}', [], "sizes"),
        ('{"sizes":null,"variants":[{"size":"L"}]}', [], "sizes"),
        ('{"color":"blue"}', [], "none"),
        ("{broken", [], "none"),
        ("", [], "none"),
        (None, [], "none"),
        ("[1,2]", [], "none"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "extra string").withColumn("v", V.parse_extra("extra"))
    labels = F.filter(F.transform(V.size_entries("v"), V.size_label), lambda s: s.isNotNull())
    out = df.select(labels.alias("l"), V.size_source("v").alias("s"),
                    V.set_sizes("v", F.array().cast("array<string>")).alias("j")).collect()
    assert [(r["l"], r["s"]) for r in out] == [(c[1], c[2]) for c in cases]
    assert out[0]["j"] == '{"color":"red","sizes":[]}'
    assert out[8]["j"] == '{"sizes":[]}' and out[11]["j"] == '{"sizes":[]}'
