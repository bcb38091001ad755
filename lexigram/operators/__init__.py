"""DataFrame-to-DataFrame steps: records, counts, the trigram model and its
ranking, decade statistics, sketches and evaluation."""
