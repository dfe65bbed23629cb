"""Sync an address master table with a publisher's snapshots and monthly deltas using Spark."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
