"""Models trained on the registry: municipality prediction, lookalike scoring and market segmentation."""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.activities import (
    all_activity_codes,
    code_array,
    has_listed_activity,
)
from firmatlas.functions.measures import total
from firmatlas.functions.text import fold_name
from firmatlas.operators.geography import registry_names
from firmatlas.operators.ranking import first_per_key, with_row_number
from firmatlas.operators.selection import filter_active
from firmatlas.operators.skew import aggregate_groups
from firmatlas.operators.summaries import activity_group_counts
from firmatlas.rules import DEFAULT_RULES, Rules
from firmatlas.schemas import SITE_KEY
from firmatlas.workspace import (
    broadcast_if_small,
    checkpoint,
    materialize,
    observed,
    run_concurrently,
)

TRAIN, TEST, UNKNOWN = "train", "test", "unknown"
ADDRESS_FIELDS = ("cep", "bairro", "ddd_1", "uf")
PROFILE_FIELDS = (
    "situacao_cadastral",
    "nome_fantasia",
    "cnae_principal",
    "cnae_secundario",
)
HASHED_FEATURES = 2**16
KMEANS_STARTS = 3
KMEANS_ATTEMPTS = 10


def _is_held_out() -> Column:
    """Flag the 20% of companies in the test set. Splitting by company avoids leakage between its similar sites."""
    return F.substring("cnpj_basico", -1, 1).isin("0", "5")


def _address_features() -> Column:
    """Build an array of address features, most predictive first. A feature is null if any component is null."""
    postal_code, district, dialling_code, state = map(F.col, ADDRESS_FIELDS)
    sector, area, region = (F.substring(postal_code, 1, digits) for digits in (5, 4, 3))
    features = [
        (state, sector),
        (state, area),
        (sector,),
        (area,),
        (state, region),
        (state, dialling_code, district),
        (state, district),
        (state, dialling_code),
        (state,),
        (),
    ]
    delimited = (
        [token for part in parts for token in (F.lit('"'), part)] for parts in features
    )
    return F.array(
        *(F.concat(F.lit(str(rank)), *tokens) for rank, tokens in enumerate(delimited))
    )


def predict_municipalities(sites: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Predict the municipality from the address for held-out sites and sites with an unknown code.

    The model is a back-off classifier. It learns the most frequent code for each feature value, such as a
    postal sector or a district within a state, and uses a site's most predictive feature seen in training.
    """
    known_codes = broadcast_if_small(
        registry_names(municipalities).select("cod_mun_rfb", F.lit(True).alias("known"))
    )
    role = (
        F.when(F.col("known").isNull(), UNKNOWN)
        .when(_is_held_out(), TEST)
        .otherwise(TRAIN)
    )
    sites = sites.join(known_codes, "cod_mun_rfb", "left").withColumn("role", role)
    site_columns = [*SITE_KEY, "role", "cod_mun_rfb"]
    sites = materialize(sites.select(*site_columns, *ADDRESS_FIELDS), "addresses")
    features = sites.select(
        *site_columns, F.posexplode(_address_features()).alias("rank", "clue")
    ).filter("clue IS NOT NULL")

    is_train = F.col("role") == TRAIN
    code = F.col("code")
    code_counts = features.groupBy(
        "clue", F.when(is_train, F.col("cod_mun_rfb")).alias("code")
    ).agg(F.count("*").alias("sites"))
    modal_code = F.min_by(
        code, F.when(code.isNotNull(), F.struct(-F.col("sites"), code))
    )
    model = aggregate_groups(
        code_counts,
        "clue",
        modal_code.alias("code"),
        size=total("sites", where=code.isNull()),
    )
    prediction = F.min_by(code, F.when(code.isNotNull(), F.col("rank")))
    return (
        model.attach(features.filter(~is_train))
        .groupBy(*site_columns)
        .agg(prediction.alias("predicted_code"))
    )


def holdout_accuracy() -> Column:
    """Return an aggregate expression for the accuracy of :func:`predict_municipalities` on held-out sites."""
    is_correct = F.col("predicted_code").eqNullSafe(F.col("cod_mun_rfb"))
    return F.avg(F.when(F.col("role") == TEST, is_correct.cast("int")))


def score_lookalikes(sites: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score each active company from 0 to 1 by its similarity to companies with a listed activity.

    Uses naive Bayes, which trains in one pass, on the trade name tokens and unlisted activity codes of the
    company's first active site. Listed codes define the label, so they are excluded from the features.
    """
    name_tokens = F.regexp_extract_all(
        F.coalesce(fold_name("nome_fantasia"), F.lit("")), F.lit(r"\p{L}+"), 0
    )
    companies = first_per_key(
        filter_active(sites, rules), ["cnpj_basico"], ["cnpj_ordem"]
    ).select(
        "cnpj_basico",
        F.when(_is_held_out(), TEST).otherwise(TRAIN).alias("role"),
        has_listed_activity(rules.activity_codes).alias("is_logistics"),
        F.array_union(
            name_tokens,
            F.array_except(all_activity_codes(), code_array(rules.activity_codes)),
        ).alias("terms"),
    )
    is_train = F.col("role") == TRAIN
    label = F.col("is_logistics")
    companies, observation = observed(
        companies, examples=F.count_if(is_train), positives=F.count_if(is_train & label)
    )
    companies = materialize(companies, "companies")
    num_examples = observation.get["examples"]
    num_positives = observation.get["positives"]
    if num_positives in (0, num_examples):
        return companies.drop("terms").withColumn(
            "score", F.lit((num_positives + 1) / (num_examples + 2))
        )

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    encoded = hashing_tf.transform(companies).withColumn("label", label.cast("double"))
    scored = NaiveBayes().fit(encoded.filter(is_train)).transform(encoded)
    return scored.select(
        "cnpj_basico",
        "role",
        "is_logistics",
        vector_to_array("probability")[1].alias("score"),
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the holdout ROC AUC of :func:`score_lookalikes`, or None if the holdout set lacks either class."""
    held_out = scores.filter(F.col("role") == TEST).select(
        "score", F.col("is_logistics").cast("double").alias("label")
    )
    if held_out.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        held_out
    )


def _fit_best_kmeans(features: DataFrame, k: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model that has no empty clusters."""
    seeds = itertools.count()
    for _ in range(KMEANS_ATTEMPTS):
        estimators = [
            KMeans(k=k, seed=next(seeds), tol=1e-9, maxIter=300)
            for _ in range(KMEANS_STARTS)
        ]
        models = run_concurrently(
            features.sparkSession,
            *(partial(estimator.fit, features) for estimator in estimators),
        )
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if sum(size > 0 for size in model.summary.clusterSizes) == k:
                return model
    raise RuntimeError(f"k-means found no split into {k} non-empty segments")


def segment_municipalities(
    published: DataFrame, k: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster official municipalities into ``k`` segments by their companies' activity group distribution.

    If there are at most ``k`` distinct distributions, each becomes its own segment.
    """
    counts = activity_group_counts(
        published.filter(F.col("codigo_ibge_7").isNotNull()), "codigo_ibge_7", rules
    )
    groups = {
        f"share_{group}": F.col(f"group_{group}") for group in rules.activity_groups
    }
    group_total = sum(groups.values())
    shares = [
        F.coalesce(F.try_divide(count, group_total), F.lit(0.0)).alias(name)
        for name, count in groups.items()
    ]
    municipalities = checkpoint(
        counts.select("codigo_ibge_7", "company_count", *shares).sortWithinPartitions(
            "codigo_ibge_7"
        )
    )

    distributions = municipalities.select(*groups).distinct()
    if distributions.count() <= k:
        numbered = municipalities.join(
            with_row_number(distributions, list(groups)), list(groups)
        )
        return numbered.select(
            *municipalities.columns, (F.col("position") - 1).alias("segment")
        )
    features = VectorAssembler(inputCols=list(groups), outputCol="features").transform(
        municipalities
    )
    return (
        _fit_best_kmeans(features, k)
        .transform(features)
        .select(*municipalities.columns, F.col("prediction").alias("segment"))
    )
