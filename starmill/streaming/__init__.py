"""Structured Streaming loads over the activity log: incremental fact
loads, running hourly play counts and a users table kept current. Each
keeps a checkpoint, so a restarted job continues where it stopped without
losing or repeating rows."""
