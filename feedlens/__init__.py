"""feedlens: engagement analytics for photo-sharing networks, as Spark jobs.

Read the network with :class:`feedlens.sources.Network`, compute analyses
from :mod:`feedlens.plans`, or run a whole job by name from :mod:`feedlens.jobs`.
"""

__version__ = "0.1.0"
