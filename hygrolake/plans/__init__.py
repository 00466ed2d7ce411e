"""Batch jobs and reports that turn raw readings into lake tables, data marts, panels and alerts."""
