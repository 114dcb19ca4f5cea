"""Query plans: functions of (session, data folder) that compose sources and operators."""
