"""Batch jobs that persist their results. Each can be interrupted at any point and safely rerun."""
