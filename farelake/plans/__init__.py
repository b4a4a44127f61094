"""Batch jobs: each reads its inputs, applies the operators, writes its outputs and reports on the run."""
