"""Indicators over the clean survey answers alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens.operators.cleaning import CLEAN_SENTIMENTS_SQL
from dexlens.operators.cross_feed import NEGATIVE_SCORE


def campaign_question_scores(answers: DataFrame) -> DataFrame:
    """Per campaign and question: answers, scored answers, mean score and negative share."""
    return (answers.groupBy("campaign_name", "question")
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.count("score_sentiment").alias("scored"),
                 F.avg("score_sentiment").alias("avg_score"),
                 F.count_if(F.col("score_sentiment") <= NEGATIVE_SCORE).alias("negative"))
            .withColumn("negative_share", F.when(F.col("scored") > 0, F.col("negative") / F.col("scored")))
            .drop("negative"))


CAMPAIGN_QUESTION_SCORES_SQL = f"""
SELECT campaign_name, question, count(*) AS answers, count(score_sentiment) AS scored,
       avg(score_sentiment) AS avg_score,
       CASE WHEN count(score_sentiment) > 0
            THEN (count(*) FILTER (WHERE score_sentiment <= 2)) / count(score_sentiment) END AS negative_share
FROM ({CLEAN_SENTIMENTS_SQL}) GROUP BY campaign_name, question
"""
