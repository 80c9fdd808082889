"""Boosted trees and a small neural network, trained data-parallel over Spark partitions."""
