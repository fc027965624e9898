"""Incrementally update stored tables as events and exports arrive.

Watermarks are deliberately not used. Tablets sync days late and their clocks can jump backwards, and those
events are audit evidence. State is kept in stored tables instead, with one load per micro-batch.
"""
