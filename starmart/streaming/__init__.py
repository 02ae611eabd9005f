"""Streaming jobs that update the fact table and its aggregates as order lines arrive.

No job uses a watermark, because a line may arrive months after its order and must still be counted.
Results do not depend on batch size, arrival order or restarts.
"""
