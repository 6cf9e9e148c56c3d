"""Statistical and machine learning models.

Like the reports, they read from the warehouse in `warehouse_dir` if one is given.
"""

from tillhouse.models.anomalies import order_anomaly_scores
from tillhouse.models.departments import product_department_model
from tillhouse.models.forecast import demand_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.repeat_buying import client_churn_model, reorder_prediction
from tillhouse.models.segments import client_segments
from tillhouse.models.stock_out_risk import oos_risk_model
from tillhouse.models.true_demand import oos_true_demand

__all__ = [
    "client_churn_model",
    "client_segments",
    "demand_forecast",
    "oos_risk_model",
    "oos_true_demand",
    "order_anomaly_scores",
    "product_department_model",
    "product_recommendations",
    "reorder_prediction",
]
