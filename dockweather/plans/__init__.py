"""Composed jobs: regional weather, dock-day demand, analysis and exports."""
