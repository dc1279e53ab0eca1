"""Shared inputs of the plans: conformed tables built lazily from one data folder."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from talentscope.operators import conform, features
from talentscope.sources.feeds import Feeds, data_version
from talentscope.sources.tables import stored_once


class Workforce:
    """Conformed tables and derived views of one data folder.

    Attributes are lazy DataFrames (plans, not data); each is built once per
    instance so that a job composing several of them shares one plan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = conform.AS_OF):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.feeds = Feeds(spark, data_dir)

    @cached_property
    def employees(self) -> DataFrame:
        f = self.feeds
        return conform.conform_employees(f.workforce_feed, f.department_codes, f.location_codes, self.as_of)

    @cached_property
    def reviews(self) -> DataFrame:
        return conform.conform_reviews(self.feeds.review_feed)

    @cached_property
    def learning(self) -> DataFrame:
        return conform.conform_learning(self.feeds.learning_feed, self.as_of)

    @cached_property
    def goals(self) -> DataFrame:
        return conform.conform_goals(self.feeds.goal_plan)

    @cached_property
    def compensation(self) -> DataFrame:
        return conform.conform_compensation(self.feeds.pay_history)

    @cached_property
    def active(self) -> DataFrame:
        return features.active_employees(self.employees)

    @cached_property
    def latest_review(self) -> DataFrame:
        return features.latest_review(self.reviews)

    @cached_property
    def master(self) -> DataFrame:
        """The feature table, computed once for the feeds as they are now and read from storage by later jobs."""
        return stored_once(self.computed_master, "features", data_version(self.spark, self.data_dir))

    @cached_property
    def computed_master(self) -> DataFrame:
        return features.master_features(self.employees, self.reviews, self.learning, self.goals,
                                        self.compensation, self.as_of)

    @cached_property
    def enriched(self) -> DataFrame:
        return features.enriched_employees(self.employees, self.reviews)
