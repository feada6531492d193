"""Batch jobs that read, transform and write stored tables, with steps ordered so that reruns are safe."""
